WITH newest AS (
    SELECT subreddit AS name, subreddit_id AS id, subscribers, type
    FROM {{submission_records}}
    QUALIFY row_number() OVER (
        PARTITION BY subreddit ORDER BY created_utc DESC, file_name DESC, line_no DESC) = 1
)
SELECT n.*,
    CASE
        WHEN s.name IS NULL THEN 'inserted'
        WHEN n.id = s.id AND n.subscribers = s.subscribers AND n.type = s.type THEN 'kept'
        ELSE 'updated'
    END AS action
FROM newest n LEFT JOIN forum_subreddits s ON s.name = n.name
UNION ALL
SELECT *, 'kept' FROM forum_subreddits ANTI JOIN newest USING (name)
