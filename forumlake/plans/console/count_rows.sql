SELECT 'comment' AS table_name, count(*) AS n FROM forum_comments
UNION ALL
SELECT 'submission', count(*) FROM forum_submissions
UNION ALL
SELECT 'subreddit', count(*) FROM forum_subreddits
