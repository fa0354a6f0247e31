-- uses: matched_lines
SELECT
    order_num, customer_key, order_date_key, count(*) AS line_count,
    sum(is_fulfilled)::BIGINT AS fulfilled_lines, sum(is_returned)::BIGINT AS returned_lines,
    coalesce(sum(net_sales), 0) AS net_sales,
    coalesce(arg_min(ship_date_key, l_shipdate), -1) AS first_ship_date_key,
    IF(count(l_receiptdate) = line_count, max(receipt_date_key), -1) AS completed_date_key,
    IF(completed_date_key = -1, NULL, max(l_receiptdate - o_orderdate))::INT AS days_to_complete,
    ['open', 'partial', 'fulfilled'][1 + min(is_fulfilled) + max(is_fulfilled)] AS status
FROM matched_lines
GROUP BY order_num, customer_key, order_date_key
