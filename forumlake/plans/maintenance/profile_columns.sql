-- The outer joins give an empty table one row of nulls, so that its columns are still listed.
WITH all_rows AS (
    SELECT 'comment' AS table_name, to_json(c) AS cells, c.id AS row_key
    FROM (SELECT 1) LEFT JOIN forum_comments c ON true
    UNION ALL
    SELECT 'submission', to_json(s), s.id FROM (SELECT 1) LEFT JOIN forum_submissions s ON true
    UNION ALL
    SELECT 'subreddit', to_json(r), r.name FROM (SELECT 1) LEFT JOIN forum_subreddits r ON true
), all_cells AS (
    SELECT table_name, row_key, cell.key AS column_name,
        CASE WHEN cell.type = 'VARCHAR' THEN cell.value ->> '$' END AS text,
        CASE WHEN cell.type <> 'VARCHAR' THEN cell.value::DOUBLE END AS number
    FROM all_rows, json_each(cells) cell
)
SELECT table_name, column_name, count(row_key) AS n_rows,
    count(row_key) - count(text) - count(number) AS n_null,
    count(DISTINCT text) + count(DISTINCT number) AS n_distinct,
    min(text) AS min_text, max(text) AS max_text,
    min(number) AS min_number, max(number) AS max_number
FROM all_cells
GROUP BY ALL
