-- uses: described_sales
SELECT
    region, nation, order_year,
    (row_number() OVER (peers ORDER BY net_sales DESC, customer_key))::INT AS position,
    customer_key, name, net_sales,
    net_sales::DOUBLE / nullif(sum(net_sales) OVER peers, 0) AS share_of_nation
FROM (
    SELECT
        region, nation, year(order_date)::INT AS order_year, customer_key, customer_name AS name,
        coalesce(sum(net_sales), 0) AS net_sales
    FROM described_sales
    WHERE order_date IS NOT NULL AND customer_member <> -1
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY region, nation, order_year)
QUALIFY position <= 10
