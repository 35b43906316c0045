SELECT subreddit,
    (row_number() OVER (PARTITION BY subreddit ORDER BY score DESC NULLS LAST, id))::INTEGER
        AS position,
    id, author, score, text
FROM forum_comments
QUALIFY position <= 10
