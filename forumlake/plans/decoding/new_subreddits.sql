SELECT * FROM {{first_subreddits}} ANTI JOIN forum_subreddits USING (name)
