WITH indexed AS (
    SELECT id, count(*) AS n_lexemes, bool_or(lexeme = 'garden') AS is_hit
    FROM {{build_postings}}
    GROUP BY id
)
SELECT 'comment' AS table_name, id AS row_key, text AS content, score AS amount,
       coalesce(n_lexemes, 0) AS n_lexemes, coalesce(is_hit, false) AS is_hit
FROM forum_comments LEFT JOIN indexed USING (id)
UNION ALL
SELECT 'submission', id, title, score, NULL, NULL FROM forum_submissions
UNION ALL
SELECT 'subreddit', name, type, subscribers, NULL, NULL FROM forum_subreddits
