-- Accepted comment lines with every text field made safe for a tab-separated line.
SELECT file_name, line_no,
    regexp_replace(replace(COLUMNS(['id', 'text', 'submission_id', 'parent_id', 'subreddit', 'author']),
                           '"', ''), '[\n\r\t\\]', ' ', 'g'),
    score, created_utc
FROM {{normalize_comments}}
