WITH RECURSIVE ranked AS (
    SELECT reply.id, parent.id AS parent,
           row_number() OVER (ORDER BY reply.score DESC NULLS LAST, reply.id) AS merit
    FROM forum_comments reply
    LEFT JOIN forum_comments parent
        ON parent.id = nullif(reply.parent_id, reply.submission_id)
        AND parent.submission_id = reply.submission_id
    WHERE reply.submission_id <> ''
), paths AS (
    SELECT id, [merit] AS path FROM ranked WHERE parent IS NULL
    UNION ALL
    SELECT ranked.id, list_append(path, merit) FROM ranked JOIN paths ON ranked.parent = paths.id
)
SELECT c.submission_id,
       row_number() OVER (PARTITION BY c.submission_id ORDER BY path) AS position,
       (len(path) - 1)::INTEGER AS indent, c.id, c.author, c.score, c.text, s.title
FROM paths
JOIN forum_comments c USING (id)
LEFT JOIN forum_submissions s ON s.id = c.submission_id
