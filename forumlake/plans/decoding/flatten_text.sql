SELECT id, regexp_replace(regexp_replace(text, '[\x00"]', '', 'g'), '[\n\r\t\\]', ' ', 'g') AS text
FROM forum_comments
