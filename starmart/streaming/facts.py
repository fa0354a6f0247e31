"""Maintain the sales fact table and its snapshots from a stream of order lines.

There is no watermark, so late-arriving lines always count toward their original dates. Writes are
idempotent by batch ID, so a micro-batch that Spark retries after a failure adds no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.keys import UNKNOWN_KEY
from starmart.maintenance.restatement import restate_months, get_affected_groups
from starmart.operators.calendars import Calendar
from starmart.operators.frames import bloom_semi_join
from starmart.operators.snapshots import build_zero_rows
from starmart.plans.dimensions import build_date_members
from starmart.plans.facts import (
    build_fact_rows,
    monthly_rows,
    build_snapshot_entries,
    sum_per_day,
)
from starmart.plans.model import (
    DAILY_SNAPSHOT,
    DEFAULT_CALENDAR,
    DIMENSION_KEY_COLUMNS,
    MONTHLY_SNAPSHOT,
    SALES_FACTS,
    SNAPSHOT_MEASURES,
    build_receipt_layout,
)
from starmart.session import temporary_table
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.specs import TableSpec
from starmart.sources.tables import Batch
from starmart.sources.warehouse import Warehouse
from starmart.streaming.feeds import DEFAULT_SLICES, Feeds, build_checkpointed_writer

FACTS_JOB = "sales_facts"
SNAPSHOT_JOB = "daily_snapshot"
DAY_KEY = "receipt_date_key"

PLACEHOLDER_ROW_PREDICATE = " AND ".join(
    [
        *(f"{key} = {UNKNOWN_KEY}" for key in DIMENSION_KEY_COLUMNS),
        *(f"{name} = 0" for name in SNAPSHOT_MEASURES),
    ]
)
# Sales with an unknown customer and part can sum to zero and look like a placeholder row, so their
# dates are tracked to tell the two apart.
DAYS_WITH_UNKNOWN_SALES = TableSpec("days_with_unknown_sales", {DAY_KEY: "bigint"})


def sales_facts_writer(
    warehouse: Warehouse, lines_df: DataFrame, orders_df: DataFrame
) -> DataStreamWriter:
    """Build a writer that appends sales facts from streaming `lines_df` and static `orders_df`."""
    fact_table = warehouse.table(SALES_FACTS).create_if_absent()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        fact_table.append(
            build_fact_rows(batch_df, orders_df), Batch(FACTS_JOB, batch_id)
        )

    return build_checkpointed_writer(lines_df, warehouse, FACTS_JOB).foreachBatch(
        append_batch
    )


def snapshots_writer(
    warehouse: Warehouse,
    lines_df: DataFrame,
    orders_df: DataFrame,
    date_dim_df: DataFrame,
    with_monthly: bool = False,
    partition_by: str = "month",
) -> DataStreamWriter:
    """Build a writer that upserts order line aggregates into the daily and monthly snapshots.

    The monthly snapshot is updated if it exists; `with_monthly` creates it. Each micro-batch
    rewrites the affected partitions, so use `partition_by="day"` when creating a large snapshot.
    """
    calendar_df = date_dim_df.selectExpr(f"key AS {DAY_KEY}")
    daily, monthly = map(warehouse.table, (DAILY_SNAPSHOT, MONTHLY_SNAPSHOT))
    if not daily.exists():
        placeholders_df = build_zero_rows(
            calendar_df, DIMENSION_KEY_COLUMNS, SNAPSHOT_MEASURES
        )
        daily.overwrite(placeholders_df, build_receipt_layout(DAY_KEY, partition_by))
    if with_monthly:
        monthly.create_if_absent(lambda: monthly_rows(daily.read()))
    unknown_sales_days = warehouse.table(DAYS_WITH_UNKNOWN_SALES).create_if_absent()

    def merge_daily_totals(
        entries_df: DataFrame, groups_df: DataFrame, batch: Batch
    ) -> None:
        unknown_df = entries_df.filter(
            " AND ".join(f"{key} = {UNKNOWN_KEY}" for key in DIMENSION_KEY_COLUMNS)
        )
        new_days_df = (
            unknown_df.select(DAY_KEY)
            .distinct()
            .join(unknown_sales_days.read(), DAY_KEY, "left_anti")
        )
        if not new_days_df.isEmpty():
            unknown_sales_days.append(new_days_df)
        partitions = daily.partitions_of(groups_df)
        existing_sales_df = (
            bloom_semi_join(daily.read(partitions), groups_df)
            .join(
                F.broadcast(
                    unknown_sales_days.read().withColumn("is_sale", F.lit(True))
                ),
                DAY_KEY,
                "left",
            )
            .filter(f"is_sale OR NOT ({PLACEHOLDER_ROW_PREDICATE})")
            .drop("is_sale")
        )
        totals_df = sum_per_day(
            existing_sales_df.unionByName(entries_df), clustered=True
        )
        daily.merge(groups_df, totals_df, partitions, batch, clustered=True)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = build_snapshot_entries(build_fact_rows(batch_df, orders_df))
        with (
            temporary_table(
                entries_df.join(F.broadcast(calendar_df), DAY_KEY, "left_semi")
            ) as new_entries_df,
            temporary_table(get_affected_groups(new_entries_df)) as groups_df,
        ):
            merge_daily_totals(new_entries_df, groups_df, Batch(SNAPSHOT_JOB, batch_id))
            if monthly.exists():
                restate_months(monthly, groups_df, daily)
        warehouse.discard_superseded()

    return build_checkpointed_writer(lines_df, warehouse, SNAPSHOT_JOB).foreachBatch(
        upsert_batch
    )


def stream_sales_facts(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    inbox: str | None = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream order lines into the sales fact table and return the table."""
    sources = Sources.at(spark, source)
    with Warehouse(spark, target).run() as warehouse:
        feeds = Feeds(warehouse, FACTS_JOB, inbox, "src_lineitem")
        feeds.require_new(warehouse.table(SALES_FACTS))
        writer = sales_facts_writer(warehouse, *feeds.streams(), sources["src_orders"])
        feeds.catch_up(writer, sources, slices)
    return warehouse.read(SALES_FACTS)


def stream_daily_snapshot(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    inbox: str | None = None,
    slices: int = DEFAULT_SLICES,
    calendar: Calendar = DEFAULT_CALENDAR,
    partition_by: str = "month",
    with_monthly: bool = False,
) -> DataFrame:
    """Stream order lines into the daily snapshot and return the snapshot."""
    sources = Sources.at(spark, source)
    orders_df = sources["src_orders"]
    date_dim_df = build_date_members(spark, calendar)
    with Warehouse(spark, target).run() as warehouse:
        feeds = Feeds(warehouse, SNAPSHOT_JOB, inbox, "src_lineitem")
        for spec in (DAILY_SNAPSHOT, MONTHLY_SNAPSHOT):
            feeds.require_new(warehouse.table(spec))
        [lines_df] = feeds.streams()
        writer = snapshots_writer(
            warehouse, lines_df, orders_df, date_dim_df, with_monthly, partition_by
        )
        feeds.catch_up(writer, sources, slices)
    return warehouse.read(DAILY_SNAPSHOT)


def stream_monthly_snapshot(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    inbox: str | None = None,
    slices: int = DEFAULT_SLICES,
    calendar: Calendar = DEFAULT_CALENDAR,
    partition_by: str = "month",
) -> DataFrame:
    """Stream order lines into both snapshots and return the monthly snapshot."""
    warehouse = Warehouse(spark, target)
    stream_daily_snapshot(
        spark,
        source,
        warehouse.location,
        inbox,
        slices,
        calendar,
        partition_by,
        with_monthly=True,
    )
    return warehouse.read(MONTHLY_SNAPSHOT)
