SELECT count(*) AS n, subreddit
FROM forum_comments
WHERE author = 'Brindle_Voxmoth'
GROUP BY subreddit
ORDER BY n DESC, subreddit NULLS FIRST
