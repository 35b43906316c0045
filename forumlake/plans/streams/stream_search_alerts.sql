SELECT DISTINCT search_id, id AS comment_id
FROM (SELECT file_name, line_no, id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word
      FROM {{normalize_comments}})
JOIN {{word_stems}} USING (word)
JOIN {{search_lexemes}} USING (lexeme)
GROUP BY search_id, id, file_name, line_no, n_wanted
HAVING count(DISTINCT lexeme) = n_wanted
