-- uses: customers_dim_after_changes
FROM customers_dim_after_changes
