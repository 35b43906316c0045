SELECT file_name, line_no,
    replace(record ->> 'body', chr(0), '') AS body,
    length(record ->> 'body') - length(body) AS n_removed
FROM {{decoded_lines}}
WHERE record IS NOT NULL AND starts_with(file_name, 'RC_')
