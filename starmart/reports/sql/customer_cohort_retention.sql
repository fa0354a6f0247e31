-- uses: described_sales, month_dim
WITH sales AS (
    SELECT
        customer_key, net_sales, date_trunc('month', order_date)::DATE AS date,
        min(date) OVER (PARTITION BY customer_key) AS cohort
    FROM described_sales
    WHERE order_date IS NOT NULL AND customer_key <> -1
)
SELECT
    strftime(cohort, '%Y%m')::BIGINT AS cohort_month_key,
    date_diff('month', cohort, date)::INT AS months_since_first,
    cohort_size, count(DISTINCT customer_key) AS active_customers,
    active_customers / cohort_size AS retention, coalesce(sum(net_sales), 0) AS net_sales
FROM (SELECT cohort, count(DISTINCT customer_key) AS cohort_size FROM sales GROUP BY ALL)
JOIN month_dim ON date >= cohort
LEFT JOIN sales USING (cohort, date)
GROUP BY cohort, date, cohort_size
