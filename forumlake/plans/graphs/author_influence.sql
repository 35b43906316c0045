WITH RECURSIVE links AS (
    SELECT from_author, to_author, 1 / count(*) OVER (PARTITION BY from_author) AS share
    FROM {{comment_answers}}
), authors AS (
    SELECT from_author AS author FROM links UNION SELECT to_author FROM links
), flows AS (
    SELECT * FROM links UNION ALL SELECT author, author, 0 FROM authors
), ranks AS (
    SELECT 0 AS step, author, 1 / count(*) OVER () AS influence FROM authors
    UNION ALL
    SELECT step + 1, to_author,
        0.15 / count(*) OVER () + 0.85 * (inflow + (1 - sum(inflow) OVER ()) / count(*) OVER ())
    FROM (
        SELECT step, to_author, sum(influence * share) AS inflow
        FROM ranks JOIN flows ON from_author = author
        WHERE step < 20
        GROUP BY ALL
    )
)
SELECT author, influence FROM ranks WHERE step = 20
