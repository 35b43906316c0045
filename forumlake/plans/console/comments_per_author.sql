SELECT count(*) AS n FROM forum_comments GROUP BY author
