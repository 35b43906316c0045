SELECT count(*) AS n, subreddit
FROM {{first_comments}}
GROUP BY subreddit
ORDER BY n DESC, subreddit
LIMIT 1000
