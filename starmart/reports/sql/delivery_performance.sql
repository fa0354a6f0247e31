-- uses: described_sales
SELECT
    * EXCLUDE (lead_days),
    lead_days[(line_count + 1) // 2]::INT AS median_lead_days,
    lead_days[(line_count * 9 + 9) // 10]::INT AS p90_lead_days
FROM (
    SELECT
        region, nation, year(order_date)::INT AS order_year, count(*) AS line_count,
        avg((receipt_date <= commit_date)::INT) AS on_time_rate,
        avg(ship_date - order_date) AS mean_days_to_ship,
        list_sort(list(receipt_date - order_date)) AS lead_days
    FROM described_sales
    WHERE COLUMNS('_date$') IS NOT NULL
    GROUP BY ALL
)
