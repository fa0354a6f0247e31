-- uses: sales_facts_after_changes
FROM sales_facts_after_changes
