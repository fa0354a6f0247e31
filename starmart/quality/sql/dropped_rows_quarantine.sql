-- uses: customers_dim, sales_facts, date_dim
SELECT
    'src_customer' AS source_table,
    IF(c_nationkey IN (SELECT n_nationkey FROM src_nation), 'no_region', 'no_nation') AS reason,
    c_custkey AS row_key, NULL::INT AS line_item_num, NULL::DECIMAL(18, 2) AS gross_sales
FROM src_customer
ANTI JOIN customers_dim ON key = c_custkey
UNION ALL
SELECT
    'src_lineitem',
    CASE
        WHEN l_orderkey IS NULL THEN 'null_order_key'
        WHEN l_linenumber IS NULL THEN 'null_line_number'
        ELSE 'no_order'
    END,
    l_orderkey, l_linenumber, l_extendedprice
FROM src_lineitem
ANTI JOIN sales_facts ON order_num = l_orderkey AND line_item_num = l_linenumber
UNION ALL
SELECT 'sales_facts', 'outside_calendar', order_num, line_item_num, gross_sales
FROM sales_facts
ANTI JOIN date_dim ON key = receipt_date_key
