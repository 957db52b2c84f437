-- Every dispatch, delivery or ticket time as written, with the time it names.
SELECT text, try_strptime(text, ['%Y-%m-%dT%H:%M:%S', '%d/%m/%Y %H:%M', '%Y-%m-%d']) AS moment
FROM (
    SELECT timestamps.shipped_at AS text FROM deliveries
    UNION SELECT timestamps.delivered_at FROM deliveries
    UNION SELECT created_at FROM support_tickets
)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4} \d\d:\d\d')
    AND text NOT LIKE '%0000%'
