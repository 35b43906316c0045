WITH flagged AS (
    SELECT coalesce(c.month, 'unknown') AS month, c.submission_id,
        s.id IS NULL AS is_orphan, w.id IS NOT NULL AS is_waiting
    FROM {{comments_with_month}} c
    LEFT JOIN forum_submissions s ON s.id = c.submission_id
    LEFT JOIN {{first_submissions}} w ON w.id = c.submission_id
)
SELECT month, count(*) AS n_comments,
    count(*) FILTER (is_orphan) AS n_orphans,
    count(*) FILTER (is_orphan AND is_waiting) AS n_resolved,
    n_orphans - n_resolved AS n_left,
    count(DISTINCT submission_id) FILTER (is_orphan AND NOT is_waiting) AS n_missing_threads
FROM flagged
GROUP BY month
