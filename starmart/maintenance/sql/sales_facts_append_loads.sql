-- uses: matched_lines
WITH facts AS (
    SELECT net_sales, year(greatest(line_loaded_at, header_loaded_at)) AS year FROM matched_lines
)
SELECT
    load_number,
    (SELECT count(*) FROM src_lineitem WHERE year(loaded_at) BETWEEN since AND till) AS lines_read,
    (SELECT count(*) FROM src_orders WHERE year(loaded_at) BETWEEN since AND till) AS headers_read,
    (SELECT count(*) FROM facts WHERE year BETWEEN since AND till) AS facts_appended,
    (SELECT coalesce(sum(net_sales), 0) FROM facts WHERE year BETWEEN since AND till)
        AS net_sales_appended,
    (
        SELECT count(*)
        FROM src_lineitem line
        WHERE year(line.loaded_at) <= till AND l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
            AND NOT EXISTS (
                FROM src_orders header
                WHERE o_orderkey = l_orderkey AND year(header.loaded_at) <= till
            )
    ) AS lines_waiting
FROM (VALUES (1, 0, 1995), (2, 1996, 1997), (3, 1998, 9999)) loads (load_number, since, till)
