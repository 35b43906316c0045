-- Accepted submission lines, with the three fields that describe their subreddit.
SELECT file_name, line_no, id,
    replace(coalesce(record ->> 'author', ''), chr(0), '') AS author,
    author_created_utc,
    created_utc,
    replace(coalesce(record ->> 'domain', ''), chr(0), '') AS domain,
    coalesce((record ->> 'is_original_content')::BOOLEAN, false) AS is_original_content,
    coalesce((record ->> 'is_self')::BOOLEAN, false) AS is_self,
    replace(coalesce(record ->> 'name', ''), chr(0), '') AS name,
    coalesce((record ->> 'num_comments')::BIGINT, 0) AS num_comments,
    coalesce((record ->> 'num_crossposts')::BIGINT, 0) AS num_crossposts,
    coalesce((record ->> 'over_18')::BOOLEAN, false) AS over18,
    coalesce((record ->> 'pinned')::BOOLEAN, false) AS pinned,
    coalesce((record ->> 'score')::BIGINT, 0) AS score,
    replace(coalesce(record ->> 'subreddit', ''), chr(0), '') AS subreddit,
    replace(coalesce(record ->> 'thumbnail', ''), chr(0), '') AS thumbnail,
    replace(coalesce(record ->> 'title', ''), chr(0), '') AS title,
    coalesce((record ->> 'total_awards_received')::BIGINT, 0) AS total_awards_received,
    coalesce((record ->> 'upvote_ratio')::DOUBLE, 0) AS upvote_ratio,
    replace(coalesce(record ->> 'url', ''), chr(0), '') AS url,
    replace(coalesce(record ->> 'url_overridden_by_dest', ''), chr(0), '') AS url_overridden_by_dest,
    coalesce((record ->> 'view_count')::BIGINT, 0) AS view_count,
    replace(coalesce(record ->> 'subreddit_id', ''), chr(0), '') AS subreddit_id,
    coalesce((record ->> 'subreddit_subscribers')::BIGINT, 0) AS subscribers,
    replace(coalesce(record ->> 'subreddit_type', ''), chr(0), '') AS type
FROM {{judged_lines}}
WHERE outcome = 'accepted' AND starts_with(file_name, 'RS_')
