SELECT unnest(['comment', 'comment_subreddit', 'comment_author', 'comment_both']) AS store,
       id, author, score AS amount
FROM {{new_comments}}
UNION ALL
SELECT unnest(['submission', 'submission_subreddit', 'submission_author']), id, author, score
FROM {{new_submissions}}
UNION ALL
SELECT 'index', id, NULL, count(*) FROM {{update_postings}} GROUP BY id
