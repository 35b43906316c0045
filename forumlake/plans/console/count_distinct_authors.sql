SELECT count(DISTINCT author) AS n FROM forum_comments
