-- uses: dimensions_build, sales_facts, daily_sales_snapshot, monthly_sales_snapshot
WITH referring AS (
    SELECT 'sales_facts' AS table_name, COLUMNS('_key') FROM sales_facts
    UNION ALL BY NAME
    SELECT 'daily_sales_snapshot' AS table_name, COLUMNS('_key') FROM daily_sales_snapshot
    UNION ALL BY NAME
    SELECT 'monthly_sales_snapshot' AS table_name, COLUMNS('_key') FROM monthly_sales_snapshot
), keys AS (
    SELECT
        *,
        CASE column_name
            WHEN 'customer_key' THEN 'customers_dim'
            WHEN 'part_key' THEN 'parts_dim'
            WHEN 'receipt_month_key' THEN 'month_dim'
            ELSE 'date_dim'
        END AS dimension
    FROM (UNPIVOT referring ON COLUMNS('_key') INTO NAME column_name VALUE missing_key)
)
SELECT table_name, column_name, missing_key, count(*) AS row_count
FROM keys
ANTI JOIN dimensions_build member ON member.table_name = dimension AND key = missing_key
GROUP BY ALL
