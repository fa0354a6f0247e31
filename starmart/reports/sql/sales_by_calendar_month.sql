-- uses: month_dim, monthly_sales_snapshot
SELECT
    month_dim.*,
    sum(num_parts) AS num_parts, sum(gross_sales) AS gross_sales, sum(net_sales) AS net_sales
FROM month_dim
JOIN monthly_sales_snapshot ON receipt_month_key = key
GROUP BY ALL
