-- uses: described_sales, date_dim
WITH stays AS (
    SELECT
        region, order_date_key AS since, IF(ship_date_key = -1, 99999999, ship_date_key) AS till,
        count(*) AS lines, sum(num_parts) AS parts, sum(gross_sales) AS gross
    FROM described_sales
    WHERE order_date_key <> -1
    GROUP BY ALL
), balances AS (
    SELECT key AS date_key, region, lines, parts, gross
    FROM date_dim JOIN stays ON since <= key AND key < till
    UNION ALL
    SELECT key, region, 0, 0, 0
    FROM (SELECT DISTINCT region FROM stays) JOIN date_dim ON key <> -1
)
SELECT
    date_key, region, sum(lines)::BIGINT AS open_lines, sum(parts) AS open_parts,
    sum(gross) AS open_gross_sales
FROM balances
GROUP BY ALL
