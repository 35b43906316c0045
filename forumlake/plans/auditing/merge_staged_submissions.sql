WITH valid AS (
    SELECT DISTINCT *
    FROM staged_submissions
    WHERE COLUMNS(* EXCLUDE (thumbnail, url, url_overridden_by_dest)) IS NOT NULL
        AND is_original_content IN (0, 1) AND is_self IN (0, 1)
        AND over18 IN (0, 1) AND pinned IN (0, 1)
        AND subreddit IN (SELECT name FROM forum_subreddits)
)
SELECT * REPLACE (is_original_content = 1 AS is_original_content, is_self = 1 AS is_self,
                  over18 = 1 AS over18, pinned = 1 AS pinned)
FROM valid ANTI JOIN forum_submissions USING (id)
QUALIFY count(*) OVER (PARTITION BY id) = 1
