-- Each decoded line with its outcome, its cleaned id and its times in whole seconds.
WITH cleaned AS (
    SELECT *,
        replace(coalesce(record ->> 'id', ''), chr(0), '') AS id,
        try_cast(trunc(try_cast(coalesce(nullif(record ->> 'created_utc', ''), '0') AS DOUBLE))
                 AS BIGINT) AS created_utc,
        try_cast(trunc(try_cast(coalesce(nullif(record ->> 'author_created_utc', ''), '0') AS DOUBLE))
                 AS BIGINT) AS author_created_utc
    FROM {{decoded_lines}}
)
SELECT *,
    CASE
        WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
        WHEN record IS NULL THEN 'malformed'
        WHEN id = '' THEN 'empty_id'
        WHEN created_utc IS NULL THEN 'bad_epoch'
        WHEN author_created_utc IS NULL AND starts_with(file_name, 'RS_') THEN 'bad_epoch'
        ELSE 'accepted'
    END AS outcome
FROM cleaned
