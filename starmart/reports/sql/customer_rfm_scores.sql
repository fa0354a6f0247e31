-- uses: described_sales
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_sales) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT
        customer_key, (DATE '1998-12-31' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_num) AS order_count, coalesce(sum(net_sales), 0) AS net_sales
    FROM described_sales
    WHERE order_date IS NOT NULL AND customer_key <> -1
    GROUP BY ALL
)
