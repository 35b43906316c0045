WITH erased(author) AS (
    VALUES ('Brindle_Voxmoth'), ('Thread_Warden_zq')
), comments AS (
    SELECT id, author, score AS amount FROM forum_comments ANTI JOIN erased USING (author)
)
SELECT 'comment' AS store, * FROM comments
UNION ALL
SELECT 'lookup', * FROM comments
UNION ALL
SELECT 'submission', id, author, score FROM forum_submissions ANTI JOIN erased USING (author)
UNION ALL
SELECT 'index', id, NULL, count(*) FROM {{build_postings}} SEMI JOIN comments USING (id) GROUP BY id
