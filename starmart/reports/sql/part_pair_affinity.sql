-- uses: order_baskets
SELECT
    a.part_key AS part_a, b.part_key AS part_b, count(*) AS pair_orders,
    a.part_orders AS orders_a, b.part_orders AS orders_b,
    pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * a.all_orders / (orders_a * orders_b) AS lift
FROM order_baskets a
JOIN order_baskets b ON a.order_num = b.order_num AND a.part_key < b.part_key
GROUP BY a.part_key, b.part_key, a.part_orders, b.part_orders, a.all_orders
HAVING pair_orders >= 3
