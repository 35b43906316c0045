-- The lexemes of each saved search, and how many it has.
SELECT search_id, lexeme, count(*) OVER (PARTITION BY search_id) AS n_wanted
FROM (SELECT search_id, unnest(regexp_extract_all(lower(terms), '[\p{L}\p{N}]+')) AS word
      FROM saved_searches)
JOIN {{word_stems}} USING (word)
GROUP BY search_id, lexeme
