WITH RECURSIVE rooted AS (
    SELECT id, id AS root_id, 0 AS depth FROM forum_comments WHERE parent_id = submission_id
    UNION ALL
    SELECT c.id, root_id, depth + 1
    FROM rooted JOIN forum_comments c ON c.parent_id = rooted.id
    WHERE c.parent_id IS DISTINCT FROM c.submission_id
)
SELECT id, root_id, depth FROM forum_comments LEFT JOIN rooted USING (id)
