SELECT count(*) AS n, subreddit
FROM forum_comments
GROUP BY subreddit
ORDER BY n DESC, subreddit NULLS FIRST
