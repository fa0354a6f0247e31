-- uses: sales_facts, customers_dim, customers_dim_after_changes
WITH absent AS (SELECT customer_key AS key FROM sales_facts EXCEPT SELECT key FROM customers_dim)
SELECT *, IF(key = -1, 'unknown', 'known') AS member_status FROM customers_dim
UNION ALL
SELECT *, 'completed' FROM customers_dim_after_changes SEMI JOIN absent USING (key)
UNION ALL
SELECT key, 'pending', 'pending', 'pending', 'pending', 'pending', 'pending'
FROM absent ANTI JOIN customers_dim_after_changes USING (key)
