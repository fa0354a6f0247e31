SELECT
    loaded_at::DATE - days_back::INT AS window_start, count(*) AS line_count,
    coalesce(sum(l_extendedprice), 0) AS gross_sales,
    count(*) FILTER (l_returnflag = 'R') AS returned_lines,
    count(*) FILTER (l_orderkey IS NULL OR l_linenumber IS NULL) AS keyless_lines,
    count(*) FILTER (loaded_at::DATE - l_receiptdate > 7) AS late_lines
FROM (SELECT *, unnest(range(7)) AS days_back FROM src_lineitem)
GROUP BY ALL
