-- Every numbered line with each header of its order: the source columns, then the fact's.
SELECT
    line.* RENAME (loaded_at AS line_loaded_at),
    header.* RENAME (loaded_at AS header_loaded_at),
    l_orderkey AS order_num, l_linenumber AS line_item_num,
    coalesce(o_custkey, -1) AS customer_key, coalesce(l_partkey, -1) AS part_key,
    l_quantity AS num_parts, l_extendedprice AS gross_sales, l_discount AS discount, l_tax AS tax,
    (l_linestatus IS NOT DISTINCT FROM 'F')::INT AS is_fulfilled,
    (l_returnflag IS NOT DISTINCT FROM 'R')::INT AS is_returned,
    TRY_CAST(
        gross_sales::DECIMAL(38, 2) * (1 - is_returned) * (1 - discount) * (1 + tax)
        AS DECIMAL(18, 2)
    ) AS net_sales,
    coalesce(strftime(o_orderdate, '%Y%m%d')::BIGINT, -1) AS order_date_key,
    coalesce(strftime(l_commitdate, '%Y%m%d')::BIGINT, -1) AS commit_date_key,
    coalesce(strftime(l_receiptdate, '%Y%m%d')::BIGINT, -1) AS receipt_date_key,
    coalesce(strftime(l_shipdate, '%Y%m%d')::BIGINT, -1) AS ship_date_key
FROM src_lineitem line
JOIN src_orders header ON o_orderkey = l_orderkey
WHERE l_linenumber IS NOT NULL
