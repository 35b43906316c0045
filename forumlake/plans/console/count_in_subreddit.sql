SELECT count(*) AS n FROM forum_comments WHERE subreddit = 'AskZorvia'
