WITH versions AS (
    SELECT l.id, l.text, l.score,
        if(c.id IS NULL, 'dump', 'stored') AS kept_from,
        if(c.id IS NULL, first_value(l.text) OVER in_order, c.text) AS kept_text,
        if(c.id IS NULL, first_value(l.score) OVER in_order, c.score) AS kept_score,
        row_number() OVER in_order AS place
    FROM {{normalize_comments}} l LEFT JOIN forum_comments c ON c.id = l.id
    WINDOW in_order AS (PARTITION BY l.id ORDER BY file_name, line_no)
)
SELECT id, kept_from, count(*) AS n_discarded,
    count(*) FILTER (text IS DISTINCT FROM kept_text) AS n_text_changed,
    count(*) FILTER (score IS DISTINCT FROM kept_score) AS n_score_changed,
    kept_score, arg_max(score, place) AS last_score
FROM versions
WHERE kept_from = 'stored' OR place > 1
GROUP BY ALL
