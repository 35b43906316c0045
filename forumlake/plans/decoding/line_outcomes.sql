SELECT file_name, outcome, count(*) AS n_lines FROM {{judged_lines}} GROUP BY ALL
