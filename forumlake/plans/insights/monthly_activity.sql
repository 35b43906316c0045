WITH months AS (
    SELECT subreddit, date_trunc('month', make_timestamp(created_utc * 1000000)) AS first_day,
        count(*) FILTER (is_comment) AS n_comments,
        count(*) FILTER (NOT is_comment) AS n_submissions,
        count(DISTINCT author) AS n_authors
    FROM {{all_posts}}
    WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL
    GROUP BY ALL
)
SELECT m.subreddit, strftime(m.first_day, '%Y-%m') AS month, m.n_comments, m.n_submissions,
    m.n_authors, m.n_comments - coalesce(earlier.n_comments, 0) AS comment_change
FROM months m
LEFT JOIN months earlier
    ON earlier.subreddit = m.subreddit AND earlier.first_day + INTERVAL 1 MONTH = m.first_day
