SELECT file_name, line_no,
    record ->> 'link_id' AS raw_link_id,
    coalesce(string_split(raw_link_id, '_')[2], raw_link_id) AS submission_id,
    record ->> 'parent_id' AS raw_parent_id,
    coalesce(string_split(raw_parent_id, '_')[2], raw_parent_id) AS parent_id
FROM {{decoded_lines}}
WHERE record IS NOT NULL AND starts_with(file_name, 'RC_')
