"""Table maintenance jobs: refreshes, merges, history tracking and incremental loads.

If a table is missing from the target, its job first creates it from the extracts. Jobs are
idempotent: they can be rerun, even after a failure, without losing or duplicating rows.
"""
