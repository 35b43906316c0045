SELECT c.id AS comment_id, c.submission_id, s.title,
    nullif(c.created_utc, 0) - nullif(s.created_utc, 0) AS delay_seconds
FROM forum_comments c JOIN forum_submissions s ON s.id = c.submission_id
