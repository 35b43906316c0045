WITH months AS (
    SELECT DISTINCT file_name[4:10] AS month FROM dump_lines WHERE file_name[1:3] IN ('RC_', 'RS_')
), posted AS (
    SELECT id, subreddit, file_name[4:10] AS month FROM {{submission_records}}
), comments AS (
    SELECT submission_id, NULL AS arrived FROM forum_comments
    UNION ALL
    SELECT submission_id, file_name[4:10]
    FROM {{normalize_comments}} ANTI JOIN forum_comments USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1
), submissions AS (
    SELECT id, NULL AS arrived FROM forum_submissions
    UNION ALL
    SELECT id, min(month) FROM posted ANTI JOIN forum_submissions USING (id) GROUP BY id
), subreddits AS (
    SELECT min(month) AS arrived
    FROM posted ANTI JOIN forum_subreddits ON subreddit = name
    GROUP BY subreddit
)
SELECT month,
    (SELECT count(*) FROM comments WHERE arrived = month) AS n_new_comments,
    (SELECT count(*) FROM submissions WHERE arrived = month) AS n_new_submissions,
    (SELECT count(*) FROM subreddits WHERE arrived = month) AS n_new_subreddits,
    (SELECT count(*)
     FROM comments c LEFT JOIN submissions s ON s.id = c.submission_id
     WHERE coalesce(c.arrived <= month, true) AND (s.id IS NULL OR s.arrived > month)) AS n_orphans
FROM months
