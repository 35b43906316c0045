SELECT * REPLACE ('0' AS created_utc) FROM {{export_rows}}
