FROM src_lineitem ANTI JOIN cdc_lineitem USING (l_orderkey, l_linenumber)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at)
FROM cdc_lineitem
QUALIFY op <> 'D' AND 1 = row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber ORDER BY changed_at DESC, change_id DESC
)
