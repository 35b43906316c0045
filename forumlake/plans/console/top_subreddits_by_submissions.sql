SELECT count(*) AS n, subreddit
FROM forum_submissions
GROUP BY subreddit
ORDER BY n DESC, subreddit
LIMIT 100
