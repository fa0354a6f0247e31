-- uses: date_dim, daily_sales_snapshot
SELECT
    date_dim.*,
    sum(num_parts) AS num_parts, sum(gross_sales) AS gross_sales, sum(net_sales) AS net_sales
FROM date_dim
JOIN daily_sales_snapshot ON receipt_date_key = key
GROUP BY ALL
