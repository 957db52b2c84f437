SELECT * EXCLUDE (loaded_at)
FROM (
    SELECT
        coalesce(r.code, upper(trim(regional_code, ' '))) AS regional_code,
        upper(trim(active_flag, ' ')) AS active_flag,
        if(upper(regional_name) LIKE '%SUL%', 'SUL', upper(trim(regional_name, ' '))) AS regional_name,
        upper(trim(manager_name, ' ')) AS regional_manager,
        coalesce(s.abbreviation, upper(trim(state, ' '))) AS state,
        _ingestion_timestamp AS loaded_at
    FROM legacy_regions
    LEFT JOIN region_spellings AS r ON r.spelling = upper(trim(regional_code, ' '))
    LEFT JOIN state_spellings AS s ON s.spelling = upper(trim(state, ' '))
)
WHERE regional_code <> 'XX'
QUALIFY 1 = row_number() OVER (
    PARTITION BY regional_code, state
    ORDER BY loaded_at DESC, active_flag DESC, regional_name DESC, regional_manager DESC
)
