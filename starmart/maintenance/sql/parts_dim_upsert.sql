-- uses: parts_dim_after_changes
SELECT *, (SELECT max(changed_at) FROM cdc_part WHERE p_partkey = key) AS last_changed_at
FROM parts_dim_after_changes
