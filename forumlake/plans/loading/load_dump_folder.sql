WITH counts (table_name, n_before, n_offered, n_inserted) AS (
    SELECT 'comment', (SELECT count(*) FROM forum_comments),
        (SELECT count(*) FROM {{normalize_comments}}), (SELECT count(*) FROM {{new_comments}})
    UNION ALL
    SELECT 'submission', (SELECT count(*) FROM forum_submissions),
        (SELECT count(*) FROM {{submission_records}}), (SELECT count(*) FROM {{new_submissions}})
    UNION ALL
    SELECT 'subreddit', (SELECT count(*) FROM forum_subreddits),
        (SELECT count(*) FROM {{submission_records}}), (SELECT count(*) FROM {{new_subreddits}})
)
SELECT *, n_offered - n_inserted AS n_skipped, n_before + n_inserted AS n_after FROM counts
