-- Every order or hire date as written, with the day it names.
SELECT text, try_strptime(text, ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d'])::DATE AS day
FROM (SELECT order_date AS text FROM erp_order_headers UNION SELECT hire_date FROM sellers)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d{4}/\d\d/\d\d') AND text NOT LIKE '%0000%'
