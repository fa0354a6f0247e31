-- uses: monthly_sales_snapshot, parts_dim, month_dim
SELECT
    *,
    num_parts_returned::DOUBLE / nullif(num_parts, 0) AS unit_return_rate,
    sales_returned::DOUBLE / nullif(gross_sales, 0) AS value_return_rate
FROM (
    SELECT
        type, year::INT AS year, quarter::INT AS quarter,
        sum(COLUMNS('num_parts|gross_sales|sales_returned'))
    FROM monthly_sales_snapshot
    JOIN month_dim ON month_dim.key = receipt_month_key AND receipt_month_key <> -1
    LEFT JOIN parts_dim ON parts_dim.key = part_key
    GROUP BY ALL
)
