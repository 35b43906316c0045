SELECT 'comment' AS table_name, id AS row_key, text AS content, score AS amount FROM {{load_comments}}
UNION ALL
SELECT 'submission', id, title, score FROM {{load_submissions}}
UNION ALL
SELECT 'subreddit', name, type, subscribers FROM {{load_subreddits}}
