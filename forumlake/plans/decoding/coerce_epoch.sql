SELECT file_name, line_no, created_utc
FROM {{judged_lines}}
WHERE record IS NOT NULL AND starts_with(file_name, 'RC_')
