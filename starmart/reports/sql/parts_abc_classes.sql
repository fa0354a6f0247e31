-- uses: sales_facts
SELECT
    part_key, net_sales, row_number() OVER ranking AS position,
    sum(net_sales) OVER ranking AS cumulative_net_sales,
    cumulative_net_sales::DOUBLE / sum(net_sales) OVER () AS cumulative_share,
    CASE
        WHEN cumulative_net_sales - net_sales < 0.80 * sum(net_sales) OVER () THEN 'A'
        WHEN cumulative_net_sales - net_sales < 0.95 * sum(net_sales) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT part_key, sum(net_sales) AS net_sales FROM sales_facts GROUP BY ALL)
WHERE part_key <> -1 AND net_sales > 0
WINDOW ranking AS (ORDER BY net_sales DESC, part_key)
