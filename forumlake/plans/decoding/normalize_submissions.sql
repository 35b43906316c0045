SELECT * EXCLUDE (subreddit_id, subscribers, type) FROM {{submission_records}}
