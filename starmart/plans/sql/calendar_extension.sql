-- uses: matched_lines
WITH bounds AS (
    SELECT
        make_date(least(1992, min(year(l_receiptdate))), 1, 1) AS first_day,
        make_date(greatest(1998, max(year(l_receiptdate))), 12, 31) AS last_day
    FROM matched_lines
), days AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS day_key, strftime(day, '%Y%m')::BIGINT AS month_key
    FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM bounds)
    UNION ALL SELECT -1, -1
)
SELECT
    month_key,
    month_key <> -1 AND month_key NOT BETWEEN 199201 AND 199812 AS is_added,
    count(DISTINCT (day_key, coalesce(customer_key, -1), coalesce(part_key, -1))) AS daily_rows,
    count(DISTINCT (coalesce(customer_key, -1), coalesce(part_key, -1))) AS monthly_rows,
    coalesce(sum(net_sales), 0) AS net_sales
FROM days
LEFT JOIN matched_lines ON receipt_date_key = day_key
GROUP BY month_key
