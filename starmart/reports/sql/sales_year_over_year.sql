-- uses: monthly_sales_snapshot, customers_dim, month_dim
WITH sums AS (
    SELECT region, receipt_month_key AS month, sum(net_sales) AS amount
    FROM monthly_sales_snapshot
    LEFT JOIN customers_dim ON key = customer_key
    WHERE receipt_month_key <> -1
    GROUP BY ALL
)
SELECT
    region, key AS month_key,
    sum(IF(month = key, amount, 0)) AS net_sales,
    net_sales::DOUBLE / num_days AS net_sales_per_day,
    sum(IF(month BETWEEN year * 100 AND key, amount, 0)) AS net_sales_ytd,
    IF(year > 1992, sum(IF(month = key - 100, amount, 0)), NULL) AS prior_year_net_sales,
    (net_sales - prior_year_net_sales)::DOUBLE / nullif(prior_year_net_sales, 0) AS growth
FROM sums
JOIN month_dim ON key <> -1
GROUP BY region, key, year, num_days
