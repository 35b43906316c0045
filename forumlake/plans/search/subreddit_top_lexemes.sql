SELECT subreddit,
    (row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, lexeme))::INTEGER AS position,
    lexeme, count(*) AS n_comments
FROM {{build_postings}} JOIN forum_comments USING (id)
WHERE subreddit <> ''
GROUP BY subreddit, lexeme
QUALIFY position <= 10
