FROM src_part ANTI JOIN cdc_part USING (p_partkey)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at, loaded_at)
FROM cdc_part
QUALIFY op <> 'D' AND 1 = row_number() OVER (
    PARTITION BY p_partkey ORDER BY changed_at DESC, change_id DESC
)
