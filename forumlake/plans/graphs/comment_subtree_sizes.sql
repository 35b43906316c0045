WITH RECURSIVE below AS (
    SELECT id AS top_id, id, 0 AS steps, score
    FROM {{comment_depths}} JOIN forum_comments USING (id)
    WHERE root_id IS NOT NULL
    UNION ALL
    SELECT top_id, c.id, steps + 1, c.score
    FROM below JOIN forum_comments c ON c.parent_id = below.id
    WHERE c.parent_id IS DISTINCT FROM c.submission_id
)
SELECT top_id AS id, count(*) FILTER (steps = 1) AS n_replies, count(*) - 1 AS n_descendants,
    max(steps) AS height, coalesce(sum(score), 0)::BIGINT AS subtree_score
FROM below
GROUP BY top_id
