-- uses: customers_dim, parts_dim, month_dim, monthly_sales_snapshot
WITH filled AS (
    SELECT 'customers_dim' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM customers_dim
    UNION ALL BY NAME
    SELECT 'parts_dim' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM parts_dim
    UNION ALL BY NAME
    SELECT 'date_dim' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM date_dim
    UNION ALL BY NAME
    SELECT 'month_dim' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM month_dim
    UNION ALL BY NAME
    SELECT 'sales_facts' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM sales_facts
    UNION ALL BY NAME
    SELECT 'daily_sales_snapshot' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM daily_sales_snapshot
    UNION ALL BY NAME
    SELECT 'monthly_sales_snapshot' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM monthly_sales_snapshot
)
SELECT
    table_name, column_name,
    table_name LIKE '%snapshot' OR column_name IN ('key', 'order_num', 'line_item_num')
        AS is_required,
    row_count, row_count - filled_count AS null_count,
    NOT (is_required AND null_count > 0) AS passed
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count))
    INTO NAME column_name VALUE filled_count
)
