-- Comments and submissions together. Placeholder authors and unknown times are null.
SELECT subreddit, nullif(nullif(author, ''), '[deleted]') AS author, score,
    nullif(created_utc, 0) AS created_utc, is_comment
FROM (
    SELECT subreddit, author, score, created_utc, true AS is_comment FROM forum_comments
    UNION ALL
    SELECT subreddit, author, score, created_utc, false FROM forum_submissions
)
