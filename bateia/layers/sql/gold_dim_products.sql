SELECT * EXCLUDE (last_api_update) FROM labelled_products
