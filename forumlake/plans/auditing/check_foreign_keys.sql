SELECT 'comment_submission' AS relation, c.id AS child_id, c.submission_id AS missing_key
FROM forum_comments c ANTI JOIN forum_submissions s ON s.id = c.submission_id
UNION ALL
SELECT 'comment_subreddit', c.id, c.subreddit
FROM forum_comments c ANTI JOIN forum_subreddits r ON r.name = c.subreddit
UNION ALL
SELECT 'submission_subreddit', s.id, s.subreddit
FROM forum_submissions s ANTI JOIN forum_subreddits r ON r.name = s.subreddit
