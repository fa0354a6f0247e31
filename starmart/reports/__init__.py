"""Reports over the star schema.

A `StarSource` argument can be a built warehouse's directory, an extracts directory, or an open
`Star`. Attributes are compared by exact match. A key missing from its dimension yields null
attributes, which are grouped like any other value.
"""
