SELECT
    regexp_replace(regexp_replace(COLUMNS(* EXCLUDE (score, created_utc)),
                                  '[\x00"]', '', 'g'), '[\n\r\t\\]', ' ', 'g'),
    score, created_utc
FROM forum_comments
