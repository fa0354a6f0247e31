-- uses: customers_dim, customers_dim_after_changes
SELECT
    coalesce(later.key, earlier.key) AS key,
    later.* EXCLUDE (key),
    CASE
        WHEN earlier.key IS NULL THEN 'added'
        WHEN later.key IS NULL THEN 'removed'
        WHEN earlier IS DISTINCT FROM later THEN 'changed'
        ELSE 'unchanged'
    END AS outcome
FROM customers_dim earlier
FULL JOIN customers_dim_after_changes later ON later.key = earlier.key
