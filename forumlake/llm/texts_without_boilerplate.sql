WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || e'\t\n\x0b\f\r') AS content
    FROM documents, unnest(string_split(text, e'\n')) WITH ORDINALITY AS split(line, place)
), widespread AS (
    SELECT content, true AS is_removed
    FROM lines
    WHERE content <> ''
    GROUP BY content
    HAVING count(DISTINCT source) >= 5
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, e'\n' ORDER BY place) FILTER (is_removed IS NULL), '') AS text,
           count(*) AS n_lines,
           count(is_removed) AS n_removed_lines
    FROM lines LEFT JOIN widespread USING (content)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
