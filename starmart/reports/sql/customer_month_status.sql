-- uses: monthly_sales_snapshot, month_dim
WITH active AS (
    SELECT customer_key, key, date AS active_on, sum(net_sales) AS amount
    FROM monthly_sales_snapshot
    JOIN month_dim ON key = receipt_month_key
    WHERE customer_key <> -1 AND key <> -1
    GROUP BY ALL
), months AS (
    SELECT customer_key, key, date, first_key
    FROM (SELECT customer_key, min(key) AS first_key FROM active GROUP BY ALL)
    JOIN month_dim ON key >= first_key
)
SELECT
    customer_key, key AS month_key, coalesce(amount, 0) AS net_sales,
    sum(amount) OVER timeline AS lifetime_net_sales,
    CASE
        WHEN key = first_key THEN 'new'
        WHEN lag(amount) OVER timeline IS NULL THEN IF(amount IS NULL, 'idle', 'reactivated')
        ELSE IF(amount IS NULL, 'lapsed', 'retained')
    END AS status,
    date_diff('month', max(active_on) OVER timeline, date)::INT AS months_since_active
FROM months
LEFT JOIN active USING (customer_key, key)
WINDOW timeline AS (PARTITION BY customer_key ORDER BY key)
