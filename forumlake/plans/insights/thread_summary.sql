SELECT s.id AS submission_id, s.num_comments AS n_claimed, count(c.id) AS n_stored,
    n_claimed - n_stored AS n_missing,
    count(*) FILTER (c.parent_id = s.id) AS n_top_level,
    count(DISTINCT c.author) FILTER (c.author NOT IN ('', '[deleted]')) AS n_authors,
    min(nullif(c.created_utc, 0) - nullif(s.created_utc, 0)) AS first_reply_seconds
FROM forum_submissions s LEFT JOIN forum_comments c ON c.submission_id = s.id
GROUP BY s.id, s.num_comments
