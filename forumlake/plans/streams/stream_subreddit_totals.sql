SELECT subreddit, count(*) AS n, coalesce(sum(score), 0)::BIGINT AS total_score,
    max(nullif(created_utc, 0)) AS last_utc
FROM forum_comments
GROUP BY subreddit
