-- The lines of dump files, each with its JSON object if the typed keys have the right kinds.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS object
    FROM dump_lines
    WHERE file_name[1:3] IN ('RC_', 'RS_')
), typed_keys AS (
    SELECT 'RC_' AS prefix, 'score' AS key, 'integer' AS kind
    UNION ALL
    SELECT 'RS_', unnest(['num_comments', 'num_crossposts', 'score', 'subreddit_subscribers',
                          'total_awards_received', 'view_count']), 'integer'
    UNION ALL
    SELECT 'RS_', unnest(['is_original_content', 'is_self', 'over_18', 'pinned']), 'flag'
    UNION ALL
    SELECT 'RS_', 'upvote_ratio', 'number'
), mistyped AS (
    SELECT DISTINCT file_name, line_no, true AS is_mistyped
    FROM objects JOIN typed_keys ON prefix = file_name[1:3]
    WHERE json_type(object, key) <> 'NULL' AND NOT CASE kind
        WHEN 'flag' THEN json_type(object, key) = 'BOOLEAN'
        WHEN 'number' THEN json_type(object, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ELSE json_type(object, key) IN ('BIGINT', 'UBIGINT')
            AND try_cast(json_extract_string(object, key) AS BIGINT) IS NOT NULL
    END
)
SELECT file_name, line_no, line, CASE WHEN is_mistyped IS NULL THEN object::JSON END AS record
FROM objects LEFT JOIN mistyped USING (file_name, line_no)
