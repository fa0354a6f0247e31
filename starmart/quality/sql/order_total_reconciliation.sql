WITH headers AS (
    SELECT
        o_orderkey AS order_num, count(*) AS headers,
        first(o_totalprice ORDER BY loaded_at DESC, o_totalprice DESC NULLS LAST) AS header_total
    FROM src_orders
    GROUP BY ALL
), lines AS (
    SELECT
        l_orderkey AS order_num, count(*) AS lines, count(amount) AS priced, sum(amount) AS billed
    FROM (
        SELECT
            *, round(l_extendedprice::DECIMAL(38, 2) * (1 - l_discount) * (1 + l_tax), 2) AS amount
        FROM src_lineitem
    )
    GROUP BY ALL
)
SELECT
    order_num, coalesce(headers, 0) AS header_count, coalesce(lines, 0) AS line_count,
    header_total, coalesce(billed, 0) AS lines_total,
    CASE
        WHEN header_count = 0 THEN 'no_header'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN header_total IS NULL OR priced < line_count THEN 'incomplete'
        WHEN header_total = lines_total THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM headers
FULL JOIN lines USING (order_num)
WHERE order_num IS NOT NULL
