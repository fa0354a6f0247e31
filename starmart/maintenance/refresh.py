"""Full SCD Type 1 refreshes: rebuild tables from the updated sources and report the differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.maintenance.merged_changes import FACT_SOURCES, MergedChangeStore
from starmart.operators.calendars import Calendar
from starmart.operators.changes import (
    apply_changes,
    count_differences,
    classify_member_changes,
)
from starmart.operators.frames import (
    split_by_bloom_filter,
    prepare_for_skew_join,
    union_all,
)
from starmart.plans.model import CUSTOMERS_DIM, DEFAULT_CALENDAR, TABLES
from starmart.plans.stages import build_if_absent, build_warehouse
from starmart.plans.star import DerivedStar
from starmart.sources.extracts import CDC_FEEDS, Extracts, Sources
from starmart.sources.tables import Commit, Table
from starmart.sources.warehouse import Warehouse

# Parquet bytes per scan task, matching the default of `spark.sql.files.maxPartitionBytes`.
TASK_BYTES = 128 * 2**20


def apply_change_feeds(sources: Sources) -> Sources:
    """Return the sources with each extract's CDC feed applied."""

    def read_with_changes(name: str) -> DataFrame:
        if name not in CDC_FEEDS:
            return sources[name]
        feed, key_cols = CDC_FEEDS[name]
        candidates, unaffected = split_by_bloom_filter(
            sources[name], sources[feed].select(*key_cols)
        )
        return unaffected.unionByName(
            apply_changes(candidates, sources[feed], key_cols)
        )

    return Sources(sources.spark, read_with_changes)


def count_differences_since(
    table: Table, base_commit: Commit, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Run `count_differences` between a table as of `base_commit` and its current version.

    Identical rows share a partition, so partitions are compared independently. Only unpartitioned
    tables and partitions larger than `task_bytes` require a shuffle.
    """
    counts = union_all(
        # Prevent Spark from collapsing a union of single-partition inputs into one task.
        prepare_for_skew_join(
            count_differences(
                before, after, bool(base_commit.layout) and size <= task_bytes
            )
        )
        for before, after, size in table.sections_since(base_commit)
    )
    return counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )


def warehouse_refresh(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Refresh all seven tables from the updated sources, and count the changed rows per table."""
    sources = Sources.at(spark, source)
    warehouse = Warehouse(spark, target)
    before = build_if_absent(warehouse, sources, calendar)
    base_commits = {
        table: table.last_commit() for table in map(warehouse.table, TABLES)
    }
    build_warehouse(warehouse, apply_change_feeds(sources), before.calendar)
    with warehouse.run():
        for extract in FACT_SOURCES:
            change_store = MergedChangeStore(warehouse, extract)
            change_store.record(change_store.news(sources))
    return union_all(
        count_differences_since(table, commit).selectExpr(
            f"'{table.spec.name}' AS table_name", "*"
        )
        for table, commit in base_commits.items()
    )


def customers_dim_refresh(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Refresh the customer dimension, and report which keys were added, removed or changed."""
    sources = Sources.at(spark, source)
    with Warehouse(spark, target).run() as warehouse:
        table = warehouse.table(CUSTOMERS_DIM)
        before = table.create_if_absent(
            lambda: DerivedStar(sources).customers_dim
        ).read()
        after = table.overwrite(DerivedStar(apply_change_feeds(sources)).customers_dim)
    return classify_member_changes(before, after)
