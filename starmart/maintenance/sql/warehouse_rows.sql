-- uses: customers_dim, parts_dim, month_dim, daily_sales_snapshot, monthly_sales_snapshot
-- Every row of the seven tables, as text.
SELECT 'customers_dim' AS table_name, t::VARCHAR AS content FROM customers_dim t
UNION ALL SELECT 'parts_dim', t::VARCHAR FROM parts_dim t
UNION ALL SELECT 'date_dim', t::VARCHAR FROM date_dim t
UNION ALL SELECT 'month_dim', t::VARCHAR FROM month_dim t
UNION ALL SELECT 'sales_facts', t::VARCHAR FROM sales_facts t
UNION ALL SELECT 'daily_sales_snapshot', t::VARCHAR FROM daily_sales_snapshot t
UNION ALL SELECT 'monthly_sales_snapshot', t::VARCHAR FROM monthly_sales_snapshot t
