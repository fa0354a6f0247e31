-- uses: monthly_sales_snapshot, monthly_sales_snapshot_after_changes
FROM monthly_sales_snapshot WHERE receipt_month_key NOT BETWEEN 199701 AND 199706
UNION ALL
FROM monthly_sales_snapshot_after_changes WHERE receipt_month_key BETWEEN 199701 AND 199706
