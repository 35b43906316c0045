WITH objects AS (
    SELECT file_name, line_no,
        CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS object
    FROM dump_lines
    WHERE file_name[1:3] IN ('RC_', 'RS_')
), last_values AS (
    SELECT file_name, entry.key AS json_key, arg_max(entry.type, entry.id) AS kind
    FROM objects, json_each(object) entry
    GROUP BY file_name, line_no, entry.key
)
SELECT file_name, json_key,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS n_lines
FROM last_values
GROUP BY ALL
