"""Default subreddits, authors and score threshold for the predefined jobs."""

BUSY_SUBREDDIT = "AskZorvia"
MIDSIZE_SUBREDDIT = "kelmball"
NEWS_SUBREDDIT = "brindlenews"
PARTITIONED_SUBREDDITS = (BUSY_SUBREDDIT, NEWS_SUBREDDIT, MIDSIZE_SUBREDDIT, "0042")
AUTHOR = "Brindle_Voxmoth"
BOT = "Thread_Warden_zq"
HIGH_SCORE = 100
