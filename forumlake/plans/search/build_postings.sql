SELECT DISTINCT lexeme, id
FROM (SELECT id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM forum_comments)
JOIN {{word_stems}} USING (word)
