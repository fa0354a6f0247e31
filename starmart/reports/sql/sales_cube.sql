-- uses: described_sales
SELECT
    grouping(region, manufacturer, order_year)::INT AS rolled_up, region, manufacturer, order_year,
    count(*) AS line_count, count(DISTINCT order_num) AS order_count,
    coalesce(sum(gross_sales), 0) AS gross_sales, coalesce(sum(net_sales), 0) AS net_sales
FROM (SELECT *, year(order_date)::INT AS order_year FROM described_sales)
GROUP BY CUBE (region, manufacturer, order_year)
HAVING line_count > 0
