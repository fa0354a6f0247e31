-- Each changed order is rebuilt just before (-1) and at (+1) every instant that changes it.
WITH moments AS (
    SELECT order_num, instant, unnest([-1, 1]) AS side
    FROM (
        SELECT l_orderkey AS order_num, changed_at AS instant FROM cdc_lineitem
        UNION SELECT o_orderkey, changed_at FROM cdc_orders
    )
), lines AS (
    SELECT *
    FROM moments JOIN (FROM src_lineitem UNION ALL BY NAME FROM cdc_lineitem) ON l_orderkey = order_num
    WHERE l_linenumber IS NOT NULL
        AND (changed_at IS NULL OR changed_at < instant OR changed_at = instant AND side = 1)
    WINDOW same_line AS (PARTITION BY order_num, instant, side, l_linenumber)
    QUALIFY count(op) OVER same_line = 0
        OR op <> 'D' AND row_number() OVER (same_line ORDER BY changed_at DESC, change_id DESC) = 1
), headers AS (
    SELECT order_num, instant, side, o_custkey, o_orderdate
    FROM moments JOIN (FROM src_orders UNION ALL BY NAME FROM cdc_orders) ON o_orderkey = order_num
    WHERE changed_at IS NULL OR changed_at < instant OR changed_at = instant AND side = 1
    WINDOW same_order AS (PARTITION BY order_num, instant, side)
    QUALIFY count(op) OVER same_order = 0
        OR op <> 'D' AND row_number() OVER (same_order ORDER BY changed_at DESC, change_id DESC) = 1
), facts AS (
    SELECT
        instant, side, order_num, l_linenumber AS line_item_num,
        coalesce(o_custkey, -1) AS customer_key, coalesce(l_partkey, -1) AS part_key,
        l_quantity AS num_parts, l_extendedprice AS gross_sales,
        l_discount AS discount, l_tax AS tax,
        TRY_CAST(
            l_extendedprice::DECIMAL(38, 2) * (l_returnflag IS DISTINCT FROM 'R')::INT
                * (1 - l_discount) * (1 + l_tax)
            AS DECIMAL(18, 2)
        ) AS net_sales,
        (l_linestatus IS NOT DISTINCT FROM 'F')::INT AS is_fulfilled,
        (l_returnflag IS NOT DISTINCT FROM 'R')::INT AS is_returned,
        coalesce(strftime(o_orderdate, '%Y%m%d')::BIGINT, -1) AS order_date_key,
        coalesce(strftime(l_commitdate, '%Y%m%d')::BIGINT, -1) AS commit_date_key,
        coalesce(strftime(l_receiptdate, '%Y%m%d')::BIGINT, -1) AS receipt_date_key,
        coalesce(strftime(l_shipdate, '%Y%m%d')::BIGINT, -1) AS ship_date_key
    FROM lines JOIN headers USING (order_num, instant, side)
)
SELECT instant AS changed_at, sum(side)::BIGINT AS copies, * EXCLUDE (instant, side)
FROM facts
GROUP BY ALL
HAVING copies <> 0
