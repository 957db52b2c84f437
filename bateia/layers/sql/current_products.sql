-- Each product's latest version.
SELECT upper(p.product_id) AS product_id, product_name, category, subcategory
FROM labelled_products AS p
WHERE p.product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY upper(p.product_id) ORDER BY last_api_update DESC, product_name DESC, category DESC, subcategory DESC
)
