-- The product dump, flat and cleaned, with each row's raw attributes, raw time and load time.
SELECT
    trim(product.product_id, ' ') AS product_code,
    upper(trim(product.name, ' ')) AS product_name,
    upper(trim(product.category, ' ')) AS category,
    upper(trim(product.subcategory, ' ')) AS subcategory,
    upper(trim(product.status, ' ')) AS product_status,
    price.amount AS price_reference,
    upper(trim(pricing.currency, ' ')) AS currency,
    CASE WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
        THEN try_cast(regexp_replace(updated_at, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(try_cast(ltrim(regexp_extract(updated_at, '[+-]\d\d:\d\d$'), '+') AS INTERVAL), INTERVAL 0 HOUR)
    END AS last_api_update,
    attributes,
    updated_at,
    _ingestion_timestamp AS loaded_at
FROM product_dump
LEFT JOIN amount_readings AS price ON price.text = pricing.list_price
