-- Comments with the UTC month of their time, which is null if the time is unknown.
SELECT *, strftime(make_timestamp(nullif(created_utc, 0) * 1000000), '%Y-%m') AS month
FROM forum_comments
