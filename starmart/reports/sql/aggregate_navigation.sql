-- uses: described_sales
SELECT request, brand, period::INT AS period, sum(amount) AS net_sales, served_from
FROM (
    SELECT
        brand, net_sales AS amount,
        unnest(['receipt_quarter', 'receipt_weekday', 'ship_year']) AS request,
        unnest([quarter(receipt_date), dayofweek(receipt_date) + 1, year(ship_date)]) AS period,
        unnest(['monthly_sales_snapshot', 'daily_sales_snapshot', 'sales_facts']) AS served_from
    FROM described_sales
    WHERE receipt_date IS NOT NULL
)
GROUP BY ALL
HAVING net_sales <> 0
