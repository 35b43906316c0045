WITH flat AS (
    SELECT
        regexp_replace(replace(COLUMNS(['id', 'author', 'domain', 'name', 'subreddit', 'thumbnail',
                                        'title', 'url', 'url_overridden_by_dest']),
                               '"', ''), '[\n\r\t\\]', ' ', 'g'),
        author_created_utc, created_utc, is_original_content, is_self, num_comments, num_crossposts,
        over18, pinned, score, total_awards_received, upvote_ratio, view_count
    FROM {{normalize_submissions}}
)
SELECT id, author, author_created_utc, created_utc, domain, is_original_content, is_self, name,
    num_comments, num_crossposts, over18, pinned, score, subreddit, thumbnail, title,
    total_awards_received, upvote_ratio, url, url_overridden_by_dest, view_count
FROM flat
