SELECT lower(domain) AS domain, count(*) AS n, count(DISTINCT subreddit) AS n_subreddits,
    sum(score)::BIGINT AS total_score
FROM forum_submissions
WHERE NOT is_self AND domain <> ''
GROUP BY 1
ORDER BY n DESC, 1
LIMIT 100
