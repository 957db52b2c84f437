SELECT * EXCLUDE (loaded_at) FROM sold_items
