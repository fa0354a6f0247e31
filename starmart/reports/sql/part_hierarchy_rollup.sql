-- uses: described_sales
WITH levels AS (
    SELECT
        (3 - grouping(manufacturer) - grouping(brand) - grouping(type))::INT AS depth,
        manufacturer, brand, type,
        coalesce(sum(num_parts), 0) AS num_parts, coalesce(sum(net_sales), 0) AS net_sales
    FROM described_sales
    GROUP BY ROLLUP (manufacturer, brand, type)
    HAVING count(*) > 0
)
SELECT child.*, child.net_sales::DOUBLE / nullif(parent.net_sales, 0) AS share_of_parent
FROM levels child
LEFT JOIN levels parent
    ON parent.depth = child.depth - 1
    AND (parent.depth < 1 OR parent.manufacturer IS NOT DISTINCT FROM child.manufacturer)
    AND (parent.depth < 2 OR parent.brand IS NOT DISTINCT FROM child.brand)
