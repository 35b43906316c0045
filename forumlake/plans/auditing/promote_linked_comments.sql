SELECT *
FROM forum_comments
WHERE submission_id IN (SELECT id FROM forum_submissions)
    AND subreddit IN (SELECT name FROM forum_subreddits)
