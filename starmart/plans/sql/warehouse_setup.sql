SELECT
    strftime(l_receiptdate, '%Y%m%d')::BIGINT AS receipt_date_key, count(*) AS line_count,
    count(*) - count(net) AS unpriced_lines, coalesce(sum(net), 0) AS net_sales
FROM (
    SELECT
        l_receiptdate,
        round(l_extendedprice::DECIMAL(38, 2) * (1 - l_discount) * (1 + l_tax), 2)
            * (l_returnflag IS DISTINCT FROM 'R')::INT AS net
    FROM src_lineitem
)
GROUP BY ALL
