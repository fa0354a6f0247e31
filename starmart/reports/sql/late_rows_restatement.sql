-- uses: matched_lines
SELECT
    receipt_date_key // 100 AS receipt_month_key, count(*) AS fact_count,
    count(*) FILTER (is_late) AS late_facts,
    coalesce(sum(net_sales) FILTER (NOT is_late), 0) AS net_sales_at_close,
    coalesce(sum(net_sales), 0) AS net_sales_final, max(arrival) AS last_arrival
FROM (
    SELECT
        *, greatest(line_loaded_at, header_loaded_at) AS arrival,
        arrival >= date_trunc('month', l_receiptdate) + INTERVAL '1 month 5 days' AS is_late
    FROM matched_lines
    WHERE year(l_receiptdate) BETWEEN 1992 AND 1998
)
GROUP BY ALL
