WITH hits AS (
    SELECT search_id, id
    FROM {{search_lexemes}} JOIN {{build_postings}} USING (lexeme)
    GROUP BY search_id, id, n_wanted
    HAVING count(*) = n_wanted
)
SELECT search_id, id AS comment_id, subreddit, score FROM hits JOIN forum_comments USING (id)
