SELECT * FROM forum_comments
