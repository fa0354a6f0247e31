-- uses: matched_lines, parts_price_history
SELECT *, gross_sales::DOUBLE / nullif(list_value, 0) AS realization
FROM (
    SELECT
        part_key, year(o_orderdate)::INT AS order_year, count(*) AS line_count,
        count(*) FILTER (l_extendedprice < num_parts::DECIMAL(38, 2) * price) AS lines_below_list,
        sum(l_extendedprice) AS gross_sales, sum(num_parts::DECIMAL(38, 2) * price) AS list_value
    FROM matched_lines
    JOIN parts_price_history
        ON key = part_key
        AND o_orderdate >= coalesce(valid_from, '-infinity')
        AND o_orderdate < coalesce(valid_to, 'infinity')
    WHERE num_parts IS NOT NULL AND l_extendedprice IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
