WITH openings AS (
    SELECT author, created_utc, score,
        coalesce(created_utc - lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc) > 1800,
                 true) AS opens
    FROM forum_comments
    WHERE created_utc <> 0 AND author NOT IN ('', '[deleted]')
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY author ORDER BY created_utc) AS session_no
    FROM openings
)
SELECT author, min(created_utc) AS start_utc, max(created_utc) AS end_utc, count(*) AS n_comments,
    coalesce(sum(score), 0)::BIGINT AS total_score
FROM numbered
GROUP BY author, session_no
