WITH texts AS (
    SELECT file_name, line_no, id, created_utc,
        coalesce((record ->> 'score')::BIGINT, 0) AS score,
        [replace(coalesce(value, ''), chr(0), '') FOR value IN
            json_extract_string(record, ['body', 'link_id', 'parent_id', 'subreddit', 'author'])] AS field
    FROM {{judged_lines}}
    WHERE outcome = 'accepted' AND starts_with(file_name, 'RC_')
)
SELECT file_name, line_no, id,
    field[1] AS text,
    coalesce(string_split(field[2], '_')[2], field[2]) AS submission_id,
    coalesce(string_split(field[3], '_')[2], field[3]) AS parent_id,
    field[4] AS subreddit,
    field[5] AS author,
    score, created_utc
FROM texts
