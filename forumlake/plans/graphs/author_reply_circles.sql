WITH RECURSIVE answers AS (
    SELECT from_author, to_author FROM {{comment_answers}}
), partners AS (
    SELECT from_author, to_author FROM answers INTERSECT SELECT to_author, from_author FROM answers
), reached AS (
    SELECT from_author AS origin, from_author AS author
    FROM partners
    GROUP BY from_author
    HAVING from_author < min(to_author)
    UNION
    SELECT origin, to_author FROM reached JOIN partners ON from_author = author WHERE origin < to_author
)
SELECT author, min(origin) AS circle, count(*) OVER (PARTITION BY min(origin)) AS n_members
FROM reached
GROUP BY author
