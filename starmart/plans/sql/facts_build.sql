-- uses: sales_facts, daily_sales_snapshot, monthly_sales_snapshot
SELECT
    table_name, left(period::VARCHAR, 4)::INT AS receipt_year, count(*) AS row_count,
    coalesce(sum(num_parts), 0) AS num_parts, coalesce(sum(gross_sales), 0) AS gross_sales,
    coalesce(sum(net_sales), 0) AS net_sales
FROM (
    SELECT 'sales_facts' AS table_name, receipt_date_key AS period, * FROM sales_facts
    UNION ALL BY NAME
    SELECT 'daily_sales_snapshot' AS table_name, receipt_date_key AS period, *
    FROM daily_sales_snapshot
    UNION ALL BY NAME
    SELECT 'monthly_sales_snapshot' AS table_name, receipt_month_key AS period, *
    FROM monthly_sales_snapshot
)
GROUP BY ALL
