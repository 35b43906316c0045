SELECT * FROM forum_comments WHERE subreddit = 'AskZorvia' AND score > 100
