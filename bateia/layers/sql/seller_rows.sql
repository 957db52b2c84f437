-- Every seller row with each matching channel, cleaned, with the seller row's load time.
SELECT
    upper(trim(seller_id, ' ')) AS seller_id,
    upper(trim(seller_name, ' ')) AS seller_name,
    upper(trim(id_canal, ' ')) AS canal_id,
    upper(trim(nome_canal, ' ')) AS canal_name,
    upper(trim(status, ' ')) AS seller_status,
    coalesce(r.code, upper(trim(regional_code, ' '))) AS regional_code,
    hired.day AS hire_date,
    s._ingestion_timestamp AS loaded_at
FROM sellers AS s
LEFT JOIN sales_channels ON upper(trim(id_canal, ' ')) = upper(trim(s.canal_id, ' '))
LEFT JOIN region_spellings AS r ON r.spelling = upper(trim(s.regional_code, ' '))
LEFT JOIN date_readings AS hired ON hired.text = s.hire_date
