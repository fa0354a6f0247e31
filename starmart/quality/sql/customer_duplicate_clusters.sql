WITH RECURSIVE accounts AS (
    SELECT
        c_custkey AS key,
        regexp_replace(c_phone, '[^0-9]', '', 'g') AS digits,
        IF(len(digits) >= 7 AND list_unique(string_split(digits, '')) > 1, digits, NULL) AS phone,
        trim(regexp_replace(translate(
            COLUMNS('c_(name|address)'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), ' +', ' ', 'g'), ' ') AS "\1"
    FROM src_customer
), links AS (
    SELECT a.key AS one, b.key AS other FROM accounts a JOIN accounts b USING (phone)
    UNION
    SELECT a.key, b.key
    FROM accounts a JOIN accounts b USING (name, address)
    WHERE name <> '' AND address <> ''
), reachable (key, reached) AS (
    SELECT key, key FROM accounts
    UNION
    SELECT key, other FROM reachable JOIN links ON one = reached
)
SELECT
    key AS customer_key, min(reached) AS master_key, count(*) AS cluster_size
FROM reachable
GROUP BY key
