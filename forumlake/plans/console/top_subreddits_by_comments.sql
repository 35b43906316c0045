SELECT * FROM {{comments_per_subreddit}}
ORDER BY n DESC, subreddit NULLS FIRST
LIMIT 1000
