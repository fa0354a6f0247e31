FROM src_customer ANTI JOIN cdc_customer USING (c_custkey)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at, loaded_at)
FROM cdc_customer
QUALIFY op <> 'D' AND 1 = row_number() OVER (
    PARTITION BY c_custkey ORDER BY changed_at DESC, change_id DESC
)
