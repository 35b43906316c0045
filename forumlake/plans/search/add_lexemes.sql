SELECT id, coalesce(tsv, []) AS tsv
FROM forum_comments
LEFT JOIN (SELECT id, list(lexeme ORDER BY lexeme) AS tsv FROM {{build_postings}} GROUP BY id) USING (id)
