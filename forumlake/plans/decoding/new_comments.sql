SELECT * FROM {{first_comments}} ANTI JOIN forum_comments USING (id)
