SELECT * EXCLUDE (loaded_at, source_file) FROM notice_rows
