SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS position
FROM forum_comments
ORDER BY position
