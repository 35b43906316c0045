SELECT search_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY c.score DESC NULLS LAST, c.id))::INTEGER
        AS position,
    comment_id, c.score, s.title, count(*) OVER (PARTITION BY search_id) AS n_hits
FROM {{run_saved_searches}}
JOIN forum_comments c ON c.id = comment_id
LEFT JOIN forum_submissions s ON s.id = c.submission_id
QUALIFY position <= 10
