WITH dated AS (
    SELECT id, month FROM {{comments_with_month}} WHERE month IS NOT NULL
), grid AS (
    SELECT unnest((SELECT list(search_id) FROM saved_searches)) AS search_id, month, n_comments
    FROM (SELECT month, count(*) AS n_comments FROM dated GROUP BY month)
), hits AS (
    SELECT search_id, month, count(*) AS n
    FROM {{run_saved_searches}} JOIN dated ON id = comment_id
    GROUP BY ALL
)
SELECT search_id, month, coalesce(n, 0) AS n_hits, n_comments, n_hits / n_comments AS share
FROM grid LEFT JOIN hits USING (search_id, month)
