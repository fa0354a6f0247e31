-- uses: matched_lines, customers_history_dim
SELECT
    coalesce(past.region, 'unknown region') AS region_as_ordered,
    coalesce(today.region, 'unknown region') AS region_current,
    count(*) AS line_count, coalesce(sum(net_sales), 0) AS net_sales
FROM matched_lines
LEFT JOIN customers_history_dim past
    ON past.key = customer_key
    AND o_orderdate >= coalesce(past.valid_from, '-infinity')
    AND o_orderdate < coalesce(past.valid_to, 'infinity')
LEFT JOIN customers_history_dim today ON today.key = customer_key AND today.is_current
GROUP BY ALL
