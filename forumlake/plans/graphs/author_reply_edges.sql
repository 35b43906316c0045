WITH answers AS (
    SELECT * FROM {{comment_answers}}
    UNION ALL
    SELECT c.author, s.author, nullif(c.created_utc, 0) - nullif(s.created_utc, 0)
    FROM forum_comments c JOIN forum_submissions s ON s.id = c.parent_id AND s.id = c.submission_id
    WHERE c.author <> s.author
        AND c.author NOT IN ('', '[deleted]') AND s.author NOT IN ('', '[deleted]')
)
SELECT from_author, to_author, count(*) AS n_replies, avg(wait) AS mean_wait_seconds
FROM answers
GROUP BY ALL
