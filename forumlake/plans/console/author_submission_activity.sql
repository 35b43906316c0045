SELECT count(*) AS n, subreddit
FROM forum_submissions
WHERE author = 'Brindle_Voxmoth'
GROUP BY subreddit
