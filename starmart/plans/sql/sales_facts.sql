-- uses: matched_lines
SELECT
    order_num, line_item_num, customer_key, part_key, num_parts, gross_sales, discount, tax,
    net_sales, is_fulfilled, is_returned,
    order_date_key, commit_date_key, receipt_date_key, ship_date_key
FROM matched_lines
