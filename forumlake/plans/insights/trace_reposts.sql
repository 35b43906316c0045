WITH posts AS (
    SELECT id, coalesce(nullif(url_overridden_by_dest, ''), nullif(url, '')) AS link,
           subreddit, nullif(created_utc, 0) AS posted, score
    FROM forum_submissions
    WHERE NOT is_self AND link IS NOT NULL
)
SELECT id, link, subreddit,
       row_number() OVER in_order AS position,
       first_value(id) OVER in_order AS original_id,
       first_value(subreddit) OVER in_order AS original_subreddit,
       posted - first_value(posted) OVER in_order AS delay_seconds,
       score - first_value(score) OVER in_order AS score_change,
       row_number() OVER (PARTITION BY link, subreddit ORDER BY posted NULLS LAST, id) = 1
           AS is_new_subreddit
FROM posts
WINDOW in_order AS (PARTITION BY link ORDER BY posted NULLS LAST, id)
QUALIFY position > 1
