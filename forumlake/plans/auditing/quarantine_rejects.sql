SELECT file_name, line, outcome AS reason
FROM {{judged_lines}}
WHERE outcome NOT IN ('accepted', 'blank')
