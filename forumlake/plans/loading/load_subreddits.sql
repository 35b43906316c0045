SELECT * FROM forum_subreddits UNION ALL SELECT * FROM {{new_subreddits}}
