-- uses: sales_facts, date_dim
SELECT
    coalesce(customer_key, -1) AS customer_key,
    coalesce(part_key, -1) AS part_key,
    coalesce(sum(num_parts), 0) AS num_parts,
    coalesce(sum(num_parts) FILTER (is_returned = 1), 0) AS num_parts_returned,
    coalesce(sum(gross_sales), 0) AS gross_sales,
    coalesce(sum(gross_sales) FILTER (is_returned = 1), 0) AS sales_returned,
    coalesce(sum(net_sales), 0) AS net_sales,
    key AS receipt_date_key
FROM date_dim
LEFT JOIN sales_facts ON receipt_date_key = key
GROUP BY ALL
