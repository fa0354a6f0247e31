-- uses: described_sales
SELECT
    nation AS customer_nation, manufacturer AS part_manufacturer,
    year(ship_date)::INT AS ship_date_year, count(*) AS line_count,
    coalesce(sum(num_parts), 0) AS num_parts, coalesce(sum(gross_sales), 0) AS gross_sales,
    coalesce(sum(net_sales), 0) AS net_sales
FROM described_sales
GROUP BY ALL
