WITH counts AS (
    SELECT
        table_name, column_name, date_trunc('month', loaded_at::TIMESTAMP)::DATE AS load_month,
        upper(trim(value, ' ')) AS code, count(*) AS n
    FROM raw_values
    WHERE column_name IN ('item_status', 'carrier.mode', 'carrier.name', 'delivery_status', 'event_type', 'severity')
        OR (table_name = 'support_tickets' AND column_name = 'status')
    GROUP BY ALL
), months AS (
    SELECT table_name, column_name, load_month, sum(n)::BIGINT AS total FROM counts GROUP BY ALL
), shifts AS (
    SELECT
        table_name, column_name, later.load_month, later.total AS row_count, earlier.total AS previous_rows, code,
        abs(
            sum(if(counts.load_month = later.load_month, n, 0)) / later.total
            - sum(if(counts.load_month = earlier.load_month, n, 0)) / earlier.total
        ) AS shift
    FROM months AS later
    JOIN months AS earlier USING (table_name, column_name)
    JOIN counts USING (table_name, column_name)
    WHERE later.load_month = earlier.load_month + INTERVAL 1 MONTH
        AND counts.load_month IN (later.load_month, earlier.load_month)
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT
    table_name, column_name, load_month, row_count, previous_rows,
    sum(shift) / 2 AS distance,
    first(code ORDER BY shift DESC, code DESC) AS most_shifted_value,
    round(sum(shift) / 2, 9) > 0.1 AS has_drifted
FROM shifts
GROUP BY ALL
