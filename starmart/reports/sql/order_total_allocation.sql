-- uses: sales_facts_deduplicated
WITH billed AS (
    SELECT o_orderkey AS order_num, (o_totalprice::DECIMAL(30, 2) * 100)::HUGEINT AS cents
    FROM src_orders
    QUALIFY 1 = row_number() OVER (
        PARTITION BY o_orderkey
        ORDER BY loaded_at DESC, o_custkey DESC, o_orderdate DESC, o_totalprice DESC
    )
), weighted AS (
    SELECT *, IF(
        max(gross_sales) OVER (PARTITION BY order_num) > 0,
        greatest(gross_sales, 0)::DECIMAL(30, 2) * 100, 1
    )::HUGEINT AS weight
    FROM sales_facts_deduplicated JOIN billed USING (order_num)
), rounded AS (
    SELECT
        *,
        abs(cents) * weight // sum(weight) OVER (PARTITION BY order_num) AS whole,
        abs(cents) * weight % sum(weight) OVER (PARTITION BY order_num) AS lost
    FROM weighted
), ranked AS (
    SELECT
        *,
        abs(cents) - sum(whole) OVER (PARTITION BY order_num) AS spare,
        row_number() OVER (PARTITION BY order_num ORDER BY lost DESC, line_item_num) AS place
    FROM rounded
)
SELECT
    order_num, line_item_num, customer_key, part_key, gross_sales,
    ((sign(cents) * (whole + (place <= spare)::INT))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)
        AS allocated_total
FROM ranked
