WITH posts AS (
    SELECT *, count(*) OVER (PARTITION BY author, subreddit) AS n_there
    FROM {{all_posts}}
    WHERE author IS NOT NULL
)
SELECT author,
    count(*) FILTER (is_comment) AS n_comments,
    count(*) FILTER (NOT is_comment) AS n_submissions,
    coalesce(sum(score), 0)::BIGINT AS total_score,
    count(DISTINCT nullif(subreddit, '')) AS n_subreddits,
    first(subreddit ORDER BY n_there DESC, subreddit) FILTER (subreddit <> '') AS home_subreddit,
    min(created_utc) AS first_utc, max(created_utc) AS last_utc
FROM posts
GROUP BY author
