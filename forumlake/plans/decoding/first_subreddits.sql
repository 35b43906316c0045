SELECT subreddit AS name, subreddit_id AS id, subscribers, type
FROM {{submission_records}}
QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY file_name, line_no) = 1
