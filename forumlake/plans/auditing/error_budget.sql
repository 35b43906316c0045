WITH files AS (
    SELECT file_name, count(*) FILTER (outcome NOT IN ('accepted', 'blank')) AS n_bad
    FROM {{judged_lines}}
    GROUP BY file_name
), running AS (
    SELECT unnest([10000, 10])::BIGINT AS budget, file_name, n_bad,
        (sum(n_bad) OVER (ORDER BY file_name))::BIGINT AS n_bad_so_far
    FROM files
)
SELECT *, n_bad_so_far > budget AS stops_load, n_bad > budget AS stops_export FROM running
