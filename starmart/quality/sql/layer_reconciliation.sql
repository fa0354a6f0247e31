-- uses: matched_lines, daily_sales_snapshot, monthly_sales_snapshot
WITH lines AS (
    SELECT
        *,
        (SELECT count(*) FROM src_orders WHERE o_orderkey = l_orderkey AND l_linenumber IS NOT NULL)
            AS facts
    FROM src_lineitem
), entries AS (
    SELECT
        coalesce(strftime(l_receiptdate, '%Y%m')::BIGINT, -1) AS period,
        l_extendedprice AS source_gross,
        IF(facts = 0, l_extendedprice, 0) AS dropped_gross,
        greatest(facts - 1, 0) * l_extendedprice AS multiplied_gross
    FROM lines
    UNION ALL BY NAME
    SELECT
        receipt_date_key AS period, gross_sales AS fact_gross,
        IF(year(l_receiptdate) NOT BETWEEN 1992 AND 1998, gross_sales, 0) AS outside_calendar_gross
    FROM matched_lines
    UNION ALL BY NAME
    SELECT receipt_date_key AS period, gross_sales AS daily_gross FROM daily_sales_snapshot
    UNION ALL BY NAME
    SELECT receipt_month_key AS period, gross_sales AS monthly_gross FROM monthly_sales_snapshot
)
SELECT
    left(period::VARCHAR, 6)::BIGINT AS receipt_month_key,
    coalesce(sum(COLUMNS('.*_gross')), 0) AS "\0"
FROM entries
GROUP BY ALL
