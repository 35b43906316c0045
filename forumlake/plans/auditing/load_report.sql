WITH stored_ids AS (
    SELECT 'RC_' AS prefix, id FROM forum_comments UNION ALL SELECT 'RS_', id FROM forum_submissions
), classes AS (
    SELECT file_name,
        CASE
            WHEN outcome = 'blank' THEN 'blank'
            WHEN outcome <> 'accepted' THEN 'rejected'
            WHEN s.id IS NOT NULL THEN 'stored'
            WHEN row_number() OVER (
                PARTITION BY file_name[1:3], outcome, l.id ORDER BY file_name, line_no) > 1
                THEN 'repeated'
            ELSE 'inserted'
        END AS class
    FROM {{judged_lines}} l LEFT JOIN stored_ids s ON s.id = l.id AND s.prefix = file_name[1:3]
)
SELECT file_name, kind, n_lines,
    count(*) FILTER (class = 'blank') AS n_blank,
    count(*) FILTER (class = 'rejected') AS n_rejected,
    count(*) FILTER (class = 'stored') AS n_stored,
    count(*) FILTER (class = 'repeated') AS n_repeated,
    count(*) FILTER (class = 'inserted') AS n_inserted
FROM {{file_routes}} LEFT JOIN classes USING (file_name)
GROUP BY ALL
