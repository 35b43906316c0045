WITH members AS (
    SELECT subreddit, author, count(*) OVER (PARTITION BY subreddit) AS size
    FROM forum_comments
    WHERE subreddit <> '' AND author NOT IN ('', '[deleted]')
    GROUP BY subreddit, author
)
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS jaccard
FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.size, b.size
HAVING n_shared >= 5
