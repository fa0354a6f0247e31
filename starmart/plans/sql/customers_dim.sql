SELECT
    -1::BIGINT AS key, 'unknown name' AS name, 'unknown address' AS address,
    'unknown nation' AS nation, 'unknown region' AS region, 'unknown phone number' AS phone
UNION ALL
SELECT c_custkey, c_name, c_address, n_name, r_name, c_phone
FROM src_customer
JOIN src_nation ON n_nationkey = c_nationkey
JOIN src_region ON r_regionkey = n_regionkey
