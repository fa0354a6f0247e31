"""Deduplicate and monitor the order line stream upstream of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.measures import TOTAL_TYPE, count_rows, total
from starmart.operators.frames import join_null_safe
from starmart.plans.facts import HAS_LINE_KEY, RETURNED
from starmart.session import temporary_table
from starmart.sources.extracts import LINE_SCHEMA, Extracts, Sources
from starmart.sources.specs import Layout, TableSpec
from starmart.sources.tables import Batch
from starmart.sources.warehouse import Warehouse
from starmart.streaming.feeds import DEFAULT_SLICES, Feeds, build_checkpointed_writer

DISTINCT_LINES = TableSpec(
    name="distinct_lines",
    description="Each order line once, however often it was delivered",
    columns=LINE_SCHEMA,
    layout=Layout(
        "receipt_month",
        "year(l_receiptdate) * 100 + month(l_receiptdate)",
        clustered=True,
    ),
)

LOAD_WINDOWS = TableSpec(
    name="load_windows",
    description="Volume and defects of the lines loaded in each sliding window of days",
    columns={
        "window_start": "date",
        "line_count": "bigint",
        "gross_sales": TOTAL_TYPE,
        "returned_lines": "bigint",
        "keyless_lines": "bigint",
        "late_lines": "bigint",
    },
    primary_key=("window_start",),
)


def distinct_lines_writer(
    warehouse: Warehouse, lines_df: DataFrame
) -> DataStreamWriter:
    """Build a writer that deduplicates order lines and appends only new ones.

    Duplicates may arrive years apart, so streaming state would grow without bound. Each micro-batch
    is instead deduplicated against the output table, comparing only rows with a matching hash in
    the month partitions that the batch touches.
    """
    table = warehouse.table(DISTINCT_LINES).create_if_absent()
    row_hash = F.xxhash64(*LINE_SCHEMA)

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(
            batch_df.select(row_hash.alias("digest")).distinct()
        ) as hashes_df:
            existing_df = table.read(table.partitions_of(batch_df))
            candidates_df = existing_df.join(
                hashes_df, row_hash == F.col("digest"), "left_semi"
            )
            new_df = join_null_safe(
                batch_df.distinct(), candidates_df, list(LINE_SCHEMA), "left_anti"
            )
            table.append(new_df, Batch(DISTINCT_LINES.name, batch_id))

    writer = build_checkpointed_writer(
        lines_df.select(*LINE_SCHEMA), warehouse, DISTINCT_LINES.name
    )
    return writer.foreachBatch(append_new_lines)


def load_monitor_writer(
    warehouse: Warehouse,
    lines_df: DataFrame,
    window_days: int = 7,
    late_after_days: int = 7,
) -> DataStreamWriter:
    """Build a writer that tracks load metrics over sliding windows starting at each midnight.

    The state holds one row per load date, which is small enough to need no watermark, so late data
    is never dropped. Only the daily aggregates are exploded into their overlapping windows.
    """
    table = warehouse.table(LOAD_WINDOWS).create_if_absent()
    load_date_sql = "CAST(loaded_at AS DATE)"
    daily_metrics_df = lines_df.groupBy(F.expr(load_date_sql).alias("day")).agg(
        count_rows().alias("line_count"),
        total("l_extendedprice").alias("gross_sales"),
        count_rows(f"l_returnflag = '{RETURNED}'").alias("returned_lines"),
        count_rows(f"NOT ({HAS_LINE_KEY})").alias("keyless_lines"),
        count_rows(
            f"datediff({load_date_sql}, l_receiptdate) > {late_after_days}"
        ).alias("late_lines"),
    )

    def write_window_metrics(daily_df: DataFrame, _batch_id: int) -> None:
        window_starts = F.expr(
            f"explode(transform(sequence(0, {window_days - 1}), back -> day - back))"
        )
        agg_exprs = (
            F.sum(name).alias(name) for name in daily_df.columns if name != "day"
        )
        windows = daily_df.withColumn("window_start", window_starts).groupBy(
            "window_start"
        )
        table.overwrite(windows.agg(*agg_exprs))
        warehouse.discard_superseded()

    writer = build_checkpointed_writer(daily_metrics_df, warehouse, LOAD_WINDOWS.name)
    return writer.outputMode("complete").foreachBatch(write_window_metrics)


def stream_line_dedup(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    inbox: str | None = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream order lines and return the deduplicated table."""
    with Warehouse(spark, target).run() as warehouse:
        feeds = Feeds(warehouse, DISTINCT_LINES.name, inbox, "src_lineitem")
        writer = distinct_lines_writer(warehouse, *feeds.streams())
        feeds.catch_up(writer, Sources.at(spark, source), slices)
    return warehouse.read(DISTINCT_LINES)


def stream_load_monitor(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    inbox: str | None = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream order lines and return load metrics for each seven-day sliding window."""
    with Warehouse(spark, target).run() as warehouse:
        feeds = Feeds(warehouse, LOAD_WINDOWS.name, inbox, "src_lineitem")
        writer = load_monitor_writer(warehouse, *feeds.streams())
        feeds.catch_up(writer, Sources.at(spark, source), slices)
    return warehouse.read(LOAD_WINDOWS)
