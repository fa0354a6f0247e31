-- uses: matched_lines
WITH judged AS (
    SELECT
        gross_sales,
        IF(num_parts IS NULL OR net_sales IS NULL, ',missing_amount', '')
        || IF(num_parts <= 0, ',quantity_not_positive', '')
        || IF(discount < 0 OR discount > 1 OR tax < 0 OR tax > 1, ',rate_out_of_range', '')
        || IF(l_shipdate < o_orderdate, ',shipped_before_ordered', '')
        || IF(l_receiptdate < l_shipdate, ',received_before_shipped', '') AS listed
    FROM matched_lines
)
SELECT
    IF(listed = '', 'none', listed[2:]) AS broken_rules, count(*) AS fact_count,
    coalesce(sum(gross_sales), 0) AS gross_sales
FROM judged
GROUP BY ALL
