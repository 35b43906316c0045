SELECT * FROM {{author_sessions}}
