-- uses: sales_facts
SELECT
    *, count(*) OVER (PARTITION BY part_key) AS part_orders,
    count(DISTINCT order_num) OVER () AS all_orders
FROM (SELECT DISTINCT order_num, part_key FROM sales_facts WHERE part_key <> -1)
