SELECT * FROM forum_comments
ORDER BY score DESC NULLS LAST, id
LIMIT 100
