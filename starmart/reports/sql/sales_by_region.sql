-- uses: sales_facts, customers_dim
SELECT
    region, count(*) AS line_count, coalesce(sum(num_parts), 0) AS num_parts,
    coalesce(sum(gross_sales), 0) AS gross_sales, coalesce(sum(net_sales), 0) AS net_sales
FROM sales_facts
LEFT JOIN customers_dim ON key = customer_key
GROUP BY region
