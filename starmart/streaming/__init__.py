"""Incremental table updates with Structured Streaming.

Each `..._writer` function takes streaming DataFrames and returns a `DataStreamWriter` checkpointed
in the target; the caller sets the trigger and starts the query. Each `stream_...` job runs one of
these writers until all available input is processed. With an `inbox`, the job ingests files from
`<inbox>/<source table>`. Otherwise, it backfills unprocessed rows from the extract.
"""
