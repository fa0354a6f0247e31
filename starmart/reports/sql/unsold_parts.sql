-- uses: described_sales, customers_dim, parts_dim
WITH offers AS (
    SELECT region, key AS part_key, brand
    FROM (SELECT DISTINCT region FROM customers_dim WHERE key <> -1 AND region IS NOT NULL)
    JOIN parts_dim ON key <> -1
), this_year AS (FROM described_sales WHERE year(o_orderdate) = 1998)
SELECT
    region, part_key, offers.brand,
    coalesce(max(order_date_key) FILTER (year(o_orderdate) < 1998), -1) AS last_order_date_key,
    part_key IN (SELECT sold.part_key FROM this_year sold) AS sold_elsewhere
FROM offers
ANTI JOIN this_year USING (region, part_key)
LEFT JOIN described_sales USING (region, part_key)
GROUP BY region, part_key, offers.brand
