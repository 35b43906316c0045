WITH offers AS (
    SELECT file_name[4:10] AS month, 'comment' AS table_name, id, text AS content, author, score,
           file_name, line_no
    FROM {{normalize_comments}}
    UNION ALL
    SELECT file_name[4:10], 'submission', id, title, author, score, file_name, line_no
    FROM {{normalize_submissions}}
), kept AS (
    -- Stored rows have no month, and come before every offer.
    SELECT * FROM (
        SELECT * FROM offers
        UNION ALL
        SELECT NULL, 'comment', id, text, author, score, NULL, NULL FROM forum_comments
        UNION ALL
        SELECT NULL, 'submission', id, title, author, score, NULL, NULL FROM forum_submissions
    )
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY file_name NULLS FIRST, line_no) = 1
)
SELECT asked.*, kept.id IS NOT NULL AS found, content, author, score
FROM (SELECT DISTINCT month, table_name, id FROM offers) asked
LEFT JOIN kept
    ON kept.table_name = asked.table_name AND kept.id = asked.id
    AND kept.month IS DISTINCT FROM asked.month
