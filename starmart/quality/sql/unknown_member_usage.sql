-- uses: sales_facts, check_foreign_keys
WITH facts AS (
    SELECT left(order_date_key::VARCHAR, 4)::INT AS order_year, net_sales, COLUMNS('_key')
    FROM sales_facts
), missing AS (
    SELECT column_name, missing_key AS key, true AS is_missing
    FROM check_foreign_keys
    WHERE table_name = 'sales_facts'
)
SELECT
    column_name, order_year, count(*) AS fact_count,
    count(*) FILTER (key <> -1 AND is_missing IS NULL) AS resolved_count,
    count(*) FILTER (key = -1) AS unknown_count,
    count(is_missing) AS missing_count,
    coalesce(sum(net_sales) FILTER (key = -1 OR is_missing), 0) AS unresolved_net_sales
FROM (UNPIVOT facts ON COLUMNS('_key') INTO NAME column_name VALUE key)
LEFT JOIN missing USING (column_name, key)
GROUP BY ALL
