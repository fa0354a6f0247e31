-- uses: daily_sales_snapshot, date_dim
SELECT
    * EXCLUDE (date),
    sum(net_sales) OVER (timeline RANGE INTERVAL 27 DAY PRECEDING) AS net_sales_28d,
    sum(net_sales) OVER (PARTITION BY customer_key, year(date) ORDER BY date) AS net_sales_ytd,
    (date - lag(date) OVER timeline)::INT AS days_since_previous
FROM (
    SELECT
        customer_key, receipt_date_key, date,
        sum(num_parts) AS num_parts, sum(gross_sales) AS gross_sales, sum(net_sales) AS net_sales
    FROM daily_sales_snapshot
    JOIN date_dim ON key = receipt_date_key
    WHERE customer_key <> -1 AND key <> -1
    GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY customer_key ORDER BY date)
