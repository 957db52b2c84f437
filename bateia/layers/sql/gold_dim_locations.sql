SELECT seller_id, if(COLUMNS(* EXCLUDE (seller_id)) <> '', COLUMNS(* EXCLUDE (seller_id)), 'NÃO INFORMADO')
FROM (
    SELECT seller_id, seller_name, canal_id, regional_name, regional_manager, state AS uf, regional_code
    FROM refined_dim_sellers
    LEFT JOIN refined_dim_regions USING (regional_code)
)
