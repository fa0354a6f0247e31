-- uses: monthly_sales_snapshot, month_dim
SELECT
    customer_key, part_key, sum(COLUMNS('num_parts|sales')), coalesce(year, -1) AS receipt_year_key
FROM monthly_sales_snapshot
JOIN month_dim ON key = receipt_month_key
GROUP BY ALL
