-- uses: described_sales, date_dim
SELECT DISTINCT
    key AS date_key,
    count(DISTINCT customer_key) OVER (PARTITION BY date) AS active_1d,
    count(DISTINCT customer_key) OVER (ORDER BY date RANGE INTERVAL 29 DAY PRECEDING) AS active_30d,
    count(DISTINCT customer_key) OVER (ORDER BY date RANGE INTERVAL 364 DAY PRECEDING)
        AS active_365d
FROM date_dim
LEFT JOIN described_sales ON order_date = date AND customer_key <> -1
WHERE key <> -1
