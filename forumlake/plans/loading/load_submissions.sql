SELECT * FROM forum_submissions UNION ALL SELECT * FROM {{new_submissions}}
