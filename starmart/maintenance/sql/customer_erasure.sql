-- uses: customers_dim, customers_history_dim, sales_facts, daily_sales_snapshot, monthly_sales_snapshot
WITH erased AS (
    SELECT c_custkey FROM cdc_customer
    QUALIFY op = 'D'
        AND row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at DESC, change_id DESC) = 1
), stored AS (
    -- Rows of one customer merge if they have the same cell; only snapshot rows can.
    SELECT 'customers_dim' AS table_name, key AS customer, [0] AS cell, NULL AS net_sales
    FROM customers_dim
    UNION ALL SELECT 'customers_history_dim', key, [version], NULL FROM customers_history_dim
    UNION ALL SELECT 'sales_facts', customer_key, [row_number() OVER ()], net_sales FROM sales_facts
    UNION ALL SELECT 'daily_sales_snapshot', customer_key, [receipt_date_key, part_key], net_sales
    FROM daily_sales_snapshot
    UNION ALL SELECT 'monthly_sales_snapshot', customer_key, [receipt_month_key, part_key], net_sales
    FROM monthly_sales_snapshot
), moved AS (
    SELECT
        *, c_custkey IS NOT NULL AS is_erased, table_name NOT LIKE '%dim' AS has_sales,
        CASE WHEN NOT is_erased THEN customer WHEN has_sales THEN -1 END AS heir
    FROM (
        VALUES ('customers_dim'), ('customers_history_dim'), ('sales_facts'),
            ('daily_sales_snapshot'), ('monthly_sales_snapshot')
    ) listed(table_name)
    LEFT JOIN stored USING (table_name)
    LEFT JOIN erased ON c_custkey = customer
)
SELECT
    table_name,
    count(customer) AS rows_before,
    count(*) FILTER (is_erased) AS rows_affected,
    count(DISTINCT (heir, cell)) FILTER (heir IS NOT NULL) AS rows_after,
    count(DISTINCT cell) FILTER (heir = -1) AS unknown_rows,
    IF(has_sales, coalesce(sum(net_sales) FILTER (heir = -1), 0), NULL) AS unknown_net_sales,
    IF(has_sales, coalesce(sum(net_sales), 0), NULL) AS net_sales
FROM moved
GROUP BY table_name, has_sales
