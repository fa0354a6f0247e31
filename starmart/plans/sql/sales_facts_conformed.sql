WITH typed AS (
    SELECT
        l_orderkey, l_linenumber, l_partkey, l_shipdate,
        (l_linestatus IS NOT DISTINCT FROM 'F')::INT AS is_fulfilled,
        (l_returnflag IS NOT DISTINCT FROM 'R')::INT AS is_returned,
        TRY_CAST(l_quantity::VARCHAR AS DECIMAL(18, 2)) AS num_parts,
        TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(18, 2)) AS gross_sales,
        TRY_CAST(l_discount::VARCHAR AS DECIMAL(18, 2)) AS discount,
        TRY_CAST(l_tax::VARCHAR AS DECIMAL(18, 2)) AS tax
    FROM lineitem
    WHERE l_linenumber IS NOT NULL
)
SELECT
    l_orderkey AS order_num, l_linenumber AS line_item_num,
    coalesce(o_custkey, -1) AS customer_key, coalesce(l_partkey, -1) AS part_key,
    num_parts, gross_sales, discount, tax,
    TRY(CAST(
        gross_sales::DECIMAL(38, 2) * (1 - is_returned) * (1 - discount) * (1 + tax)
        AS DECIMAL(18, 2)
    )) AS net_sales,
    is_fulfilled, is_returned,
    coalesce(strftime(o_orderdate, '%Y%m%d')::BIGINT, -1) AS order_date_key,
    -1::BIGINT AS commit_date_key,
    -1::BIGINT AS receipt_date_key,
    coalesce(strftime(l_shipdate, '%Y%m%d')::BIGINT, -1) AS ship_date_key
FROM typed
JOIN orders ON o_orderkey = l_orderkey
