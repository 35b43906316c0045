-- Replies to comments between two different people.
SELECT c.author AS from_author, p.author AS to_author,
    nullif(c.created_utc, 0) - nullif(p.created_utc, 0) AS wait
FROM forum_comments c JOIN forum_comments p ON p.id = c.parent_id
WHERE c.parent_id IS DISTINCT FROM c.submission_id AND c.author <> p.author
    AND c.author NOT IN ('', '[deleted]') AND p.author NOT IN ('', '[deleted]')
