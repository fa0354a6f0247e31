-- uses: matched_lines
SELECT
    order_num, line_item_num, customer_key, part_key, num_parts, gross_sales, discount, tax,
    net_sales, is_fulfilled, is_returned,
    order_date_key, commit_date_key, receipt_date_key, ship_date_key
FROM matched_lines
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_num, line_item_num
    ORDER BY
        header_loaded_at DESC, o_custkey DESC, o_orderdate DESC,
        line_loaded_at DESC, l_partkey DESC, l_quantity DESC, l_extendedprice DESC,
        l_discount DESC, l_tax DESC, l_returnflag DESC, l_linestatus DESC,
        l_shipdate DESC, l_commitdate DESC, l_receiptdate DESC
)
