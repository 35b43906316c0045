WITH names AS (
    SELECT name AS subreddit FROM forum_subreddits
    UNION
    SELECT subreddit FROM {{all_posts}} WHERE subreddit IS NOT NULL
)
SELECT subreddit, name IS NOT NULL AS is_listed, subscribers, type,
    count(*) FILTER (NOT is_comment) AS n_submissions,
    count(*) FILTER (is_comment) AS n_comments,
    count(DISTINCT author) FILTER (is_comment) AS n_commenters,
    avg(score) FILTER (is_comment) AS mean_comment_score
FROM names
LEFT JOIN forum_subreddits ON name = subreddit
LEFT JOIN {{all_posts}} USING (subreddit)
GROUP BY ALL
