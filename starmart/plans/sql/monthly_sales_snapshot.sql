-- uses: daily_sales_snapshot, date_dim
SELECT
    customer_key, part_key, sum(COLUMNS('num_parts|sales')),
    coalesce(year * 100 + month_number, -1) AS receipt_month_key
FROM daily_sales_snapshot
JOIN date_dim ON key = receipt_date_key
GROUP BY ALL
