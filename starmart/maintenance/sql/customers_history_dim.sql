WITH states AS (
    SELECT *, IF(op = 'D', NULL, [c_name, c_address, c_nationkey::VARCHAR, c_phone]) AS state
    FROM (FROM src_customer UNION ALL BY NAME FROM cdc_customer)
    QUALIFY row_number() OVER (PARTITION BY c_custkey, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY c_custkey ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT
        *, lead(changed_at) OVER (PARTITION BY c_custkey ORDER BY changed_at NULLS FIRST) AS ends
    FROM turns
)
SELECT
    c_custkey AS key,
    row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at NULLS FIRST)::INT AS version,
    c_name AS name, c_address AS address, n_name AS nation, r_name AS region, c_phone AS phone,
    changed_at AS valid_from, ends AS valid_to, ends IS NULL AS is_current
FROM periods
LEFT JOIN src_nation ON n_nationkey = c_nationkey
LEFT JOIN src_region ON r_regionkey = n_regionkey
WHERE state IS NOT NULL
