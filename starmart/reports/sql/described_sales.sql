-- uses: matched_lines, customers_dim, parts_dim
-- Every sale with the attributes of its customer and part.
SELECT
    sale.*,
    customer.key AS customer_member, customer.name AS customer_name, nation, region,
    part.name AS part_name, manufacturer, brand, type,
    IF(year(COLUMNS('^[lo]_(.*)date$')) BETWEEN 1992 AND 1998, COLUMNS('^[lo]_(.*)date$'), NULL)
        AS "\1_date"
FROM matched_lines sale
LEFT JOIN customers_dim customer ON customer.key = customer_key
LEFT JOIN parts_dim part ON part.key = part_key
