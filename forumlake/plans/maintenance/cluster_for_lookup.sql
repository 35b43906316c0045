SELECT 'comment_subreddit' AS lookup, id, subreddit, author, score
FROM forum_comments WHERE subreddit = 'kelmball'
UNION ALL
SELECT 'comment_author', id, subreddit, author, score
FROM forum_comments WHERE author = 'Brindle_Voxmoth'
UNION ALL
SELECT 'comment_both', id, subreddit, author, score
FROM forum_comments WHERE subreddit = 'AskZorvia' AND author = 'Brindle_Voxmoth'
UNION ALL
SELECT 'submission_subreddit', id, subreddit, author, score
FROM forum_submissions WHERE subreddit = 'kelmball'
UNION ALL
SELECT 'submission_author', id, subreddit, author, score
FROM forum_submissions WHERE author = 'Brindle_Voxmoth'
