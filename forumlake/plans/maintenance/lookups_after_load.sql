WITH comments AS (
    SELECT id, subreddit, author, score, false AS is_new FROM forum_comments
    UNION ALL
    SELECT id, subreddit, author, score, true FROM {{new_comments}}
), submissions AS (
    SELECT id, subreddit, author, score, false AS is_new FROM forum_submissions
    UNION ALL
    SELECT id, subreddit, author, score, true FROM {{new_submissions}}
)
SELECT 'comment_subreddit' AS lookup, * FROM comments WHERE subreddit = 'kelmball'
UNION ALL
SELECT 'comment_author', * FROM comments WHERE author = 'Brindle_Voxmoth'
UNION ALL
SELECT 'comment_both', * FROM comments WHERE subreddit = 'AskZorvia' AND author = 'Brindle_Voxmoth'
UNION ALL
SELECT 'comment_partition', * FROM comments WHERE subreddit = 'brindlenews'
UNION ALL
SELECT 'submission_subreddit', * FROM submissions WHERE subreddit = 'kelmball'
UNION ALL
SELECT 'submission_author', * FROM submissions WHERE author = 'Brindle_Voxmoth'
