WITH cells AS (
    SELECT *
    FROM (SELECT id AS row_id, COLUMNS(* EXCLUDE (thumbnail, url, url_overridden_by_dest))::VARCHAR
          FROM staged_submissions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), broken AS (
    SELECT row_id AS id, 'not_null' AS rule, column_name FROM cells WHERE cell IS NULL
    UNION ALL
    SELECT row_id, 'flag', column_name
    FROM cells
    WHERE column_name IN ('is_original_content', 'is_self', 'over18', 'pinned')
        AND cell NOT IN ('0', '1')
    UNION ALL
    SELECT id, 'primary_key', 'id'
    FROM staged_submissions
    QUALIFY count(id) OVER (PARTITION BY id) > 1
    UNION ALL
    SELECT id, 'foreign_key', 'subreddit'
    FROM staged_submissions
    WHERE subreddit IS NOT NULL AND subreddit NOT IN (SELECT name FROM forum_subreddits)
)
SELECT id, rule, column_name, count(*) AS n_rows FROM broken GROUP BY ALL
