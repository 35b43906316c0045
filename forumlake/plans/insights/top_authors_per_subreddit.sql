WITH counts AS (
    SELECT subreddit, author, count(*) AS n, n / sum(count(*)) OVER (PARTITION BY subreddit) AS share
    FROM forum_comments
    WHERE subreddit <> ''
    GROUP BY subreddit, author
)
SELECT subreddit,
    (row_number() OVER (PARTITION BY subreddit ORDER BY n DESC, author))::INTEGER AS position,
    author, n, share
FROM counts
WHERE author NOT IN ('', '[deleted]')
QUALIFY position <= 10
