-- uses: date_dim
SELECT
    coalesce(year * 100 + month_number, -1) AS key, min(date) AS date, month_name, month_number,
    quarter, year, max(day_of_month) AS num_days
FROM date_dim
GROUP BY ALL
