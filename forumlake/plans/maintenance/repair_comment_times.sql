WITH dated AS (
    SELECT id, created_utc AS found
    FROM {{normalize_comments}}
    WHERE created_utc <> 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1
)
SELECT stored.* REPLACE (coalesce(found, created_utc) AS created_utc), found IS NOT NULL AS repaired
FROM forum_comments stored
LEFT JOIN dated ON dated.id = CASE WHEN coalesce(stored.created_utc, 0) = 0 THEN stored.id END
