SELECT * EXCLUDE (file_name, line_no)
FROM {{normalize_submissions}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1
