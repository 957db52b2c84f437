-- Every product version with a label for its missing attributes.
SELECT
    product_code AS product_id,
    if(product_name <> '', product_name, 'NÃO INFORMADO') AS product_name,
    if(category <> '', category, 'NÃO INFORMADO') AS category,
    if(subcategory <> '', subcategory, 'NÃO INFORMADO') AS subcategory,
    if(product_status <> '', product_status, 'NÃO INFORMADO') AS product_status,
    last_api_update
FROM product_versions
