SELECT * FROM forum_comments WHERE id = (SELECT max(id) FROM forum_comments)
