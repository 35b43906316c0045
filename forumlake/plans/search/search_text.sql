SELECT * FROM forum_comments WHERE id IN (SELECT id FROM {{build_postings}} WHERE lexeme = 'garden')
