-- uses: order_baskets
WITH RECURSIVE held (order_num, parts, all_orders) AS (
    SELECT order_num, [part_key], all_orders FROM order_baskets
    UNION ALL
    SELECT order_num, list_append(parts, part_key) AS grown, all_orders
    FROM held
    JOIN order_baskets USING (order_num, all_orders)
    WHERE part_key > parts[-1] AND len(parts) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, all_orders / 2000)
)
SELECT
    parts[1] AS part_1, parts[2] AS part_2, parts[3] AS part_3, parts[4] AS part_4,
    len(parts)::INT AS set_size, count(*) AS order_count, count(*) / all_orders AS support
FROM held
WHERE len(parts) > 1
GROUP BY parts, all_orders
