-- uses: customers_dim, parts_dim, date_dim, month_dim
SELECT *, key = -1 AS is_unknown
FROM (
    SELECT 'customers_dim' AS table_name, key, name AS label FROM customers_dim
    UNION ALL SELECT 'parts_dim', key, name FROM parts_dim
    UNION ALL SELECT 'date_dim', key, day_of_week_name FROM date_dim
    UNION ALL SELECT 'month_dim', key, month_name FROM month_dim
)
