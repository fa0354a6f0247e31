-- uses: described_sales
SELECT
    order_num, line_item_num, customer_name, nation, region, part_name, brand,
    order_date, commit_date, ship_date, receipt_date, num_parts, gross_sales, net_sales,
    coalesce(year(receipt_date), -1)::INT AS receipt_year
FROM described_sales
