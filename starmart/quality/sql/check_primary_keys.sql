-- uses: customers_dim, parts_dim, month_dim, monthly_sales_snapshot
WITH keyed (table_name, key, content) AS (
    SELECT 'customers_dim', [key], t::VARCHAR FROM customers_dim t
    UNION ALL
    SELECT 'parts_dim', [key], t::VARCHAR FROM parts_dim t
    UNION ALL
    SELECT 'date_dim', [key], t::VARCHAR FROM date_dim t
    UNION ALL
    SELECT 'month_dim', [key], t::VARCHAR FROM month_dim t
    UNION ALL
    SELECT 'sales_facts', [order_num, line_item_num], t::VARCHAR FROM sales_facts t
    UNION ALL
    SELECT 'daily_sales_snapshot', [receipt_date_key, customer_key, part_key], t::VARCHAR
    FROM daily_sales_snapshot t
    UNION ALL
    SELECT 'monthly_sales_snapshot', [receipt_month_key, customer_key, part_key], t::VARCHAR
    FROM monthly_sales_snapshot t
)
SELECT
    table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3,
    count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY ALL
HAVING row_count > 1
