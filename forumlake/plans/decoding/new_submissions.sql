SELECT * FROM {{first_submissions}} ANTI JOIN forum_submissions USING (id)
