-- uses: sales_facts
WITH steps AS (
    SELECT
        left(order_date_key::VARCHAR, 6)::BIGINT AS order_month_key,
        gross_sales,
        IF(net_sales IS NULL, gross_sales, 0) AS unpriced_gross,
        IF(net_sales IS NULL, 0, gross_sales * is_returned) AS returned_gross,
        round(kept * discount, 2) AS discounts,
        round(kept * (1 - discount) * tax, 2) AS taxes,
        net_sales - (kept - discounts + taxes) AS rounding,
        net_sales
    FROM (
        SELECT
            *, IF(net_sales IS NULL OR is_returned = 1, NULL, gross_sales::DECIMAL(38, 2)) AS kept
        FROM sales_facts
    )
)
SELECT order_month_key, coalesce(sum(COLUMNS(* EXCLUDE (order_month_key))), 0)
FROM steps
GROUP BY ALL
