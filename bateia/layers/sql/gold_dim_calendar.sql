SELECT
    day::DATE AS date_key,
    year(day)::INTEGER AS year,
    month(day)::INTEGER AS month,
    monthname(day) AS month_name,
    quarter(day)::INTEGER AS quarter
FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days (day)
