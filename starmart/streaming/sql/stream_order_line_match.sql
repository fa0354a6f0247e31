SELECT
    l_orderkey AS order_num, l_linenumber AS line_item_num, coalesce(o_custkey, -1) AS customer_key,
    l_extendedprice AS gross_sales,
    line.loaded_at AS line_loaded_at, header.loaded_at AS header_loaded_at
FROM src_lineitem line
LEFT JOIN src_orders header
    ON o_orderkey = l_orderkey
    AND header.loaded_at >= line.loaded_at - INTERVAL 90 DAY
    AND header.loaded_at <= line.loaded_at + INTERVAL 7 DAY
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
