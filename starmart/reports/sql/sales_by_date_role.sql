-- uses: described_sales, month_dim
WITH roles AS (
    SELECT
        net_sales, unnest([1, 2, 3, 4]) AS role,
        unnest([order_date, commit_date, ship_date, receipt_date]) AS day
    FROM described_sales
)
SELECT
    key AS month_key,
    coalesce(sum(net_sales) FILTER (role = 1), 0) AS ordered_net_sales,
    coalesce(sum(net_sales) FILTER (role = 2), 0) AS committed_net_sales,
    coalesce(sum(net_sales) FILTER (role = 3), 0) AS shipped_net_sales,
    coalesce(sum(net_sales) FILTER (role = 4), 0) AS received_net_sales,
    IF(key = -1, NULL, ordered_net_sales::DOUBLE / nullif(shipped_net_sales, 0)) AS book_to_bill
FROM month_dim
LEFT JOIN roles ON coalesce(strftime(day, '%Y%m')::BIGINT, -1) = key
GROUP BY key
