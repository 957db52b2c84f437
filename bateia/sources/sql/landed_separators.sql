-- Every file in the inbox with its separator; null if it is not delimited text.
SELECT
    f.file_name,
    f.feed,
    CASE
        WHEN f.feed = 'legacy_regions' THEN '|'
        WHEN f.feed NOT IN ('erp_order_headers', 'erp_order_items', 'sellers') THEN NULL
        WHEN len(string_split(line, ';')) > len(string_split(line, ',')) THEN ';'
        ELSE ','
    END AS separator
FROM landing_files AS f
LEFT JOIN landed_lines AS l ON l.file_name = f.file_name AND line_number = 1
