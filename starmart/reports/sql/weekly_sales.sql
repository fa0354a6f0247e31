-- uses: daily_sales_snapshot, date_dim
SELECT *, net_sales - lag(net_sales) OVER (ORDER BY iso_year, iso_week) AS change_from_previous
FROM (
    SELECT
        isoyear(date)::INT AS iso_year, week(date)::INT AS iso_week,
        date_trunc('week', date)::DATE AS week_start, count(DISTINCT date)::INT AS calendar_days,
        sum(net_sales) AS net_sales,
        sum(IF(is_weekend, 0, net_sales)) AS weekday_net_sales,
        sum(IF(is_weekend, net_sales, 0)) AS weekend_net_sales
    FROM daily_sales_snapshot
    JOIN date_dim ON key = receipt_date_key AND key <> -1
    GROUP BY ALL
)
