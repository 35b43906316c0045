SELECT file_name,
    CASE file_name[1:3] WHEN 'RC_' THEN 'comment' WHEN 'RS_' THEN 'submission' ELSE 'other' END AS kind,
    CASE WHEN kind <> 'other' THEN file_name[4:10] END AS month,
    count(*) AS n_lines
FROM dump_lines
GROUP BY file_name
