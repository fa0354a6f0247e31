SELECT
    strftime(day, '%Y%m%d')::BIGINT AS key, day::DATE AS date, dayname(day) AS day_of_week_name,
    isodow(day) % 7 + 1 AS day_of_week, dayofmonth(day) AS day_of_month,
    strftime(day, '%j')::INT AS day_of_year, week(day) AS week_of_year,
    monthname(day) AS month_name, month(day) AS month_number, quarter(day) AS quarter,
    year(day) AS year, isodow(day) > 5 AS is_weekend
FROM range(DATE '1992-01-01', DATE '1999-01-01', INTERVAL 1 DAY) days (day)
UNION ALL BY NAME
SELECT -1 AS key, 'unknown day of week' AS day_of_week_name, 'unknown month' AS month_name
