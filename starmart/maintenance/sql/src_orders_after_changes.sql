FROM src_orders ANTI JOIN cdc_orders USING (o_orderkey)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at)
FROM cdc_orders
QUALIFY op <> 'D' AND 1 = row_number() OVER (
    PARTITION BY o_orderkey ORDER BY changed_at DESC, change_id DESC
)
