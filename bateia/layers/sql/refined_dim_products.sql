SELECT * EXCLUDE (attributes, updated_at, loaded_at) FROM product_versions
