WITH sizes (table_name, n_columns, n_stored, n_loaded) AS (
    SELECT 'comment', 8, (SELECT count(*) FROM forum_comments),
        (SELECT count(*) FROM {{first_comments}})
    UNION ALL
    SELECT 'submission', 21, (SELECT count(*) FROM forum_submissions),
        (SELECT count(*) FROM {{first_submissions}})
    UNION ALL
    SELECT 'subreddit', 4, (SELECT count(*) FROM forum_subreddits),
        (SELECT count(*) FROM {{first_subreddits}})
)
SELECT unnest(['ensured', 'emptied', 'reloaded']) AS stage, table_name,
    unnest([n_stored, 0, n_loaded]) AS n_rows, n_columns::BIGINT AS n_columns
FROM sizes
