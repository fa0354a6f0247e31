FROM (
    SELECT p_partkey, p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice
    FROM src_part
) members (key, name, manufacturer, brand, type, size, container, price)
UNION ALL BY NAME
SELECT
    -1 AS key, 'unknown part' AS name, 'unknown manufacturer' AS manufacturer,
    'unknown brand' AS brand, 'unknown type' AS type, 'unknown container' AS container
