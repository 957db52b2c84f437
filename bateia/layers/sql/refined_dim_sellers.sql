SELECT * EXCLUDE (loaded_at) FROM seller_rows
