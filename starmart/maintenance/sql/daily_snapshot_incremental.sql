-- uses: daily_sales_snapshot, daily_sales_snapshot_after_changes
SELECT *, true AS is_restated
FROM (FROM daily_sales_snapshot_after_changes EXCEPT FROM daily_sales_snapshot)
UNION ALL
SELECT *, false FROM (FROM daily_sales_snapshot_after_changes INTERSECT FROM daily_sales_snapshot)
