SELECT subreddit, make_timestamp(created_utc * 1000000)::DATE AS day, count(DISTINCT id) AS n_comments
FROM {{normalize_comments}}
WHERE created_utc <> 0
GROUP BY ALL
