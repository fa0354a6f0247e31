"""Reading source extracts and delimited records, and storing warehouse tables."""
