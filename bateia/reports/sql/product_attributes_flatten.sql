WITH members AS (
    SELECT product_code, updated_at, attribute_name, attributes -> ('/' || attribute_name) AS member
    FROM (
        SELECT *, unnest(json_keys(attributes)) AS attribute_name
        FROM (
            SELECT product_code, last_api_update AS updated_at, try_cast(attributes AS JSON) AS attributes
            FROM product_versions
        )
    )
)
SELECT product_code, updated_at AS last_api_update, attribute_name, NULL::INTEGER AS element_position,
    member ->> '$' AS attribute_value
FROM members
WHERE json_type(member) <> 'ARRAY'
UNION ALL
SELECT product_code, updated_at, attribute_name, generate_subscripts(elements, 1)::INTEGER, unnest(elements)
FROM (SELECT *, member ->> '$[*]' AS elements FROM members WHERE json_type(member) = 'ARRAY')
