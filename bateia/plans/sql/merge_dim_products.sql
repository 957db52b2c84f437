SELECT
    upper(product_code) AS product_id,
    * EXCLUDE (product_code, attributes, updated_at, loaded_at),
    min(loaded_at) OVER (PARTITION BY upper(product_code)) AS first_loaded_at
FROM product_versions
WHERE product_code <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY upper(product_code)
    ORDER BY last_api_update DESC, product_name DESC, category DESC, subcategory DESC, product_status DESC,
        price_reference DESC, currency DESC
)
