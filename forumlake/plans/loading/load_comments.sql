SELECT * FROM forum_comments UNION ALL SELECT * FROM {{new_comments}}
