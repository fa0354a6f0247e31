-- uses: dimensions_build, facts_build
SELECT
    table_name, coalesce(sum(row_count), 0)::BIGINT AS row_count,
    coalesce(sum(num_parts), 0) AS num_parts, coalesce(sum(gross_sales), 0) AS gross_sales,
    coalesce(sum(net_sales), 0) AS net_sales
FROM (VALUES ('sales_facts'), ('daily_sales_snapshot'), ('monthly_sales_snapshot')) t (table_name)
LEFT JOIN facts_build USING (table_name)
GROUP BY ALL
UNION ALL BY NAME
SELECT table_name, count(*) AS row_count FROM dimensions_build GROUP BY ALL
