-- uses: matched_lines
WITH dated AS (
    SELECT
        is_fulfilled, l_returnflag, net_sales,
        unnest(['order', 'commit', 'ship', 'receipt']) AS date_role,
        unnest([order_date_key, commit_date_key, ship_date_key, receipt_date_key]) AS given
    FROM matched_lines
), revised AS (
    SELECT *, CASE
        WHEN given BETWEEN 19920101 AND 19981231 THEN given
        WHEN given <> -1 THEN -4
        WHEN date_role IN ('ship', 'receipt') AND is_fulfilled = 0 THEN -2
        WHEN date_role = 'receipt' AND l_returnflag = 'N' THEN -3
        ELSE -1 END AS date_key
    FROM dated
)
SELECT
    date_role, date_key,
    CASE date_key WHEN -1 THEN 'Unknown' WHEN -2 THEN 'Not Applicable' WHEN -3 THEN 'Pending'
        WHEN -4 THEN 'Outside Calendar' ELSE 'Day' END AS member_kind,
    count(*) AS fact_count, coalesce(sum(net_sales), 0) AS net_sales
FROM revised
GROUP BY ALL
