SELECT count(*) AS n, author
FROM forum_comments
GROUP BY author
ORDER BY n DESC, author NULLS FIRST
LIMIT 100
