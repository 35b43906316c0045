SELECT * EXCLUDE (file_name, line_no)
FROM {{flat_comment_records}} ANTI JOIN forum_comments USING (id)
WHERE starts_with(file_name, 'RC_2023-01')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1
