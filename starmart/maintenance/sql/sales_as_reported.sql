-- uses: sales_facts, sales_adjustment_ledger
WITH entries AS (
    SELECT receipt_date_key, NULL::DATE AS quarter_end, 1 AS copies, net_sales FROM sales_facts
    UNION ALL
    SELECT
        receipt_date_key, (date_trunc('quarter', changed_at) + INTERVAL 3 MONTH)::DATE - 1,
        copies, net_sales
    FROM sales_adjustment_ledger
), movements AS (
    SELECT
        IF(receipt_date_key = -1, -1, receipt_date_key // 100) AS receipt_month_key, quarter_end,
        sum(copies)::BIGINT AS fact_change,
        coalesce(sum(copies * net_sales::DECIMAL(38, 2)), 0) AS net_sales_change
    FROM entries
    GROUP BY ALL
)
SELECT
    *,
    (sum(fact_change) OVER so_far)::BIGINT AS fact_count,
    sum(net_sales_change) OVER so_far AS net_sales
FROM movements
WINDOW so_far AS (PARTITION BY receipt_month_key ORDER BY quarter_end NULLS FIRST)
