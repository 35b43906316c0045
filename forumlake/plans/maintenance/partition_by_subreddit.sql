SELECT *,
    coalesce(list_position(['AskZorvia', 'brindlenews', 'kelmball', '0042'], subreddit), 0)
        AS partition_no
FROM forum_comments
