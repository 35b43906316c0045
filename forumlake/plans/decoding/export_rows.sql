SELECT COLUMNS(* EXCLUDE (file_name, line_no))::VARCHAR FROM {{flat_comment_records}}
