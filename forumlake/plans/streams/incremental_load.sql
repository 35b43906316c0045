SELECT 'comment' AS table_name, id AS row_key, text AS content, score AS amount FROM {{new_comments}}
UNION ALL
SELECT 'submission', id, title, score FROM {{new_submissions}}
UNION ALL
SELECT 'subreddit', name, type, subscribers FROM {{new_subreddits}}
