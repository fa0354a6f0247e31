WITH split AS (
    SELECT record_id, [nullif(trim(piece, ' '), '') FOR piece IN string_split(raw_text, '|')] AS f
    FROM landing_lineitem
), typed AS (
    SELECT
        *,
        TRY_CAST(f[1] AS BIGINT) AS l_orderkey, TRY_CAST(f[2] AS INT) AS l_linenumber,
        TRY_CAST(f[3] AS BIGINT) AS l_partkey, TRY_CAST(f[4] AS DECIMAL(18, 2)) AS l_quantity,
        TRY_CAST(f[5] AS DECIMAL(18, 2)) AS l_extendedprice,
        TRY_CAST(f[6] AS DECIMAL(18, 2)) AS l_discount, TRY_CAST(f[7] AS DECIMAL(18, 2)) AS l_tax,
        f[8] AS l_returnflag, f[9] AS l_linestatus, TRY_CAST(f[10] AS DATE) AS l_shipdate,
        TRY_CAST(f[11] AS DATE) AS l_commitdate, TRY_CAST(f[12] AS DATE) AS l_receiptdate
    FROM split
), judged AS (
    SELECT
        *,
        CASE
            WHEN len(f) <> 12 THEN 'field_count'
            WHEN list_count(f) <> converted
                OR list_bool_or([v NOT SIMILAR TO '-?\d+' FOR v IN f[1:3]])
                OR list_bool_or([v NOT SIMILAR TO '-?\d+(\.\d\d?)?' FOR v IN f[4:7]])
                OR list_bool_or([v NOT SIMILAR TO '\d{4}-\d\d-\d\d' FOR v IN f[10:12]])
                OR list_min(f[10:12]) < '0001'
                THEN 'bad_value'
            WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'missing_key'
        END AS reject_reason
    FROM (SELECT *, list_count([UNPACK(COLUMNS('^l_')::VARCHAR)]) AS converted FROM typed)
)
SELECT record_id, reject_reason, IF(reject_reason IS NULL, COLUMNS('^l_.*'), NULL) AS "\0"
FROM judged
