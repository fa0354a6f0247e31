"""Apply line item and order changes to the stored sales fact table and its snapshots."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.keys import UNKNOWN_KEY, month_key, parent_period_key
from starmart.maintenance.members import DEFAULT_BUCKETS
from starmart.maintenance.merged_changes import FACT_SOURCES, MergedChangeStore
from starmart.maintenance.refresh import apply_change_feeds
from starmart.operators.calendars import Calendar
from starmart.operators.changes import apply_changes
from starmart.operators.frames import (
    split_by_bloom_filter,
    union_all,
    bloom_semi_join,
    bloom_anti_join,
)
from starmart.plans.dimensions import build_date_members
from starmart.plans.facts import (
    daily_rows,
    build_fact_rows,
    monthly_rows,
    align_to_calendar,
    build_snapshot_entries,
    sum_per_day,
)
from starmart.plans.jobs import summarize_tables
from starmart.plans.model import (
    DAILY_SNAPSHOT,
    DATE_DIM,
    DEFAULT_CALENDAR,
    MONTHLY_SNAPSHOT,
    SALES_FACTS,
)
from starmart.plans.stages import build_dimensions, build_if_absent
from starmart.plans.star import DerivedStar
from starmart.session import run_concurrently, materialize, materialize_as_parquet
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse

MONTH_KEY_COLUMN = "receipt_month_key"


@dataclass(frozen=True)
class Revision:
    """Pending changes, the orders they affect, and the recomputed fact rows for those orders."""

    news: dict[MergedChangeStore, DataFrame]
    orders: DataFrame
    facts: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse, sources: Sources, num_buckets: int) -> Revision:
        """Recompute orders with pending changes from the extracts and all changes to date."""
        stores = [
            MergedChangeStore(warehouse, extract, num_buckets)
            for extract in FACT_SOURCES
        ]
        pending_dfs = run_concurrently(
            warehouse.spark, *(partial(store.news, sources) for store in stores)
        )
        pending_changes = dict(zip(stores, pending_dfs, strict=True))
        order_key_dfs = (
            df.selectExpr(f"{store.key[0]} AS order_num")
            for store, df in pending_changes.items()
        )
        orders = materialize_as_parquet(union_all(order_key_dfs).distinct())

        def get_current_rows(extract: str, store: MergedChangeStore) -> DataFrame:
            order_keys = orders.toDF(store.key[0])
            source_df = bloom_semi_join(
                sources[extract].select(*FACT_SOURCES[extract]), order_keys
            )
            merged_changes = store.stored(orders).join(
                order_keys, order_keys.columns, "left_semi"
            )
            return apply_changes(
                source_df, merged_changes.unionByName(pending_changes[store]), store.key
            )

        return cls(
            pending_changes,
            orders,
            materialize(build_fact_rows(*map(get_current_rows, FACT_SOURCES, stores))),
        )

    def affected(self, facts: DataFrame) -> DataFrame:
        """Return the affected orders' existing rows in `facts` plus their recomputed rows."""
        return bloom_semi_join(facts, self.orders).unionByName(self.facts)

    def applied_to(self, facts: DataFrame) -> DataFrame:
        """Return `facts` with the affected orders replaced by their recomputed rows."""
        return bloom_anti_join(facts, self.orders).unionByName(self.facts)


def apply_revision(
    warehouse: Warehouse, revision: Revision, calendar: Calendar
) -> DataFrame:
    """Merge a revision into the stored fact table and any existing snapshots.

    Only partitions with affected rows are rewritten. The fact table is written after the snapshots
    so that a retry can still find the groups the affected orders previously belonged to. A stored
    `date_dim` takes precedence over `calendar`. Returns the affected daily groups.
    """
    fact_table, daily_table, monthly_table, date_table = map(
        warehouse.table, (SALES_FACTS, DAILY_SNAPSHOT, MONTHLY_SNAPSHOT, DATE_DIM)
    )
    affected_groups = materialize_as_parquet(
        get_affected_groups(revision.affected(fact_table.read()))
    )
    partitions = fact_table.partitions_of(affected_groups)
    if daily_table.exists():
        date_dim = (
            date_table.read()
            if date_table.exists()
            else build_date_members(warehouse.spark, calendar)
        )
        _restate_days(
            daily_table,
            affected_groups,
            revision.applied_to(fact_table.read(partitions)),
            date_dim,
        )
        if monthly_table.exists():
            restate_months(monthly_table, affected_groups, daily_table)
    fact_table.merge(revision.orders, revision.facts, partitions)
    run_concurrently(
        warehouse.spark,
        *(partial(store.record, changes) for store, changes in revision.news.items()),
    )
    return affected_groups


def get_affected_groups(affected_facts: DataFrame) -> DataFrame:
    """Return the facts' distinct daily groups, plus each day's unknown group (its zero row)."""
    stack_expr = f"stack(2, customer_key, part_key, {UNKNOWN_KEY}L, {UNKNOWN_KEY}L)"
    groups = affected_facts.selectExpr(
        "receipt_date_key", f"{stack_expr} AS (customer_key, part_key)"
    )
    return groups.distinct()


def _restate_days(
    daily_table: Table, groups: DataFrame, facts: DataFrame, date_dim: DataFrame
) -> None:
    """Re-aggregate the given groups from the facts. Unlike applying deltas, this is idempotent."""
    entries = align_to_calendar(build_snapshot_entries(facts), date_dim)
    daily_table.merge(groups, sum_per_day(bloom_semi_join(entries, groups)))


def restate_months(
    monthly_table: Table, daily_groups: DataFrame, daily_table: Table
) -> None:
    """Re-aggregate the monthly groups that contain `daily_groups` from the daily snapshot."""
    month_key_col = parent_period_key("receipt_date_key")
    monthly_groups = (
        daily_groups.withColumn(MONTH_KEY_COLUMN, month_key_col)
        .drop("receipt_date_key")
        .distinct()
    )
    date_keys_expr = f"IF({MONTH_KEY_COLUMN} < 0, array({MONTH_KEY_COLUMN}), sequence({MONTH_KEY_COLUMN} * 100 + 1, {MONTH_KEY_COLUMN} * 100 + 31))"
    date_keys = (
        monthly_groups.select(MONTH_KEY_COLUMN)
        .distinct()
        .selectExpr(f"explode({date_keys_expr}) AS receipt_date_key")
    )
    daily_df = daily_table.read(daily_table.partitions_of(date_keys)).withColumn(
        MONTH_KEY_COLUMN, month_key_col
    )
    monthly_table.merge(
        monthly_groups,
        monthly_rows(bloom_semi_join(daily_df, monthly_groups), clustered=True),
        clustered=True,
    )


def sales_facts_merge(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge late-arriving line items, corrections, returns and cancellations into the fact table.

    The feeds only need to contain changes since the last merge. Merged changes are tracked in
    `buckets` separately rewritable partitions, so duplicate or stale changes are ignored.
    """
    sources = Sources.at(spark, source)
    with Warehouse(spark, target).run() as warehouse:
        _, revision = run_concurrently(
            spark,
            lambda: _get_or_create_facts(warehouse, sources),
            lambda: Revision.of(warehouse, sources, buckets),
        )
        apply_revision(warehouse, revision, calendar)
    return warehouse.read(SALES_FACTS)


def daily_snapshot_incremental(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update the stored daily snapshot and its fact table from the change feeds.

    Returns the snapshot, with `is_restated` flagging new or changed rows.
    """
    sources = Sources.at(spark, source)
    with Warehouse(spark, target).run() as warehouse:
        daily_table = warehouse.table(DAILY_SNAPSHOT)

        def build_initial_snapshot() -> DataFrame:
            facts = _get_or_create_facts(warehouse, sources)
            return daily_rows(
                facts, build_date_members(spark, calendar), clustered=True
            )

        previous_snapshot, revision = run_concurrently(
            spark,
            lambda: daily_table.create_if_absent(
                build_initial_snapshot, clustered=True
            ).read(),
            lambda: Revision.of(warehouse, sources, buckets),
        )
        _get_or_create_facts(warehouse, sources)
        affected_groups = apply_revision(warehouse, revision, calendar)
    old_df, _ = split_by_bloom_filter(previous_snapshot, affected_groups)
    new_df, unchanged_df = split_by_bloom_filter(daily_table.read(), affected_groups)
    joined_df = new_df.join(
        old_df.selectExpr("*", "true AS was_held"), new_df.columns, "left"
    )
    flagged_df = joined_df.selectExpr(
        *new_df.columns, "was_held IS NULL AS is_restated"
    )
    return flagged_df.unionByName(unchanged_df.selectExpr("*", "false AS is_restated"))


def warehouse_incremental_refresh(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Apply all change feeds to the seven tables without rebuilding the three large ones.

    Returns each table's row count and totals, which match those of a full refresh.
    """
    sources = Sources.at(spark, source)
    warehouse = Warehouse(spark, target)
    stored_star = build_if_absent(warehouse, sources, calendar)
    with warehouse.run():
        _, revision = run_concurrently(
            spark,
            lambda: build_dimensions(
                warehouse, apply_change_feeds(sources), stored_star.calendar
            ),
            lambda: Revision.of(warehouse, sources, buckets),
        )
        apply_revision(warehouse, revision, stored_star.calendar)
    return summarize_tables(warehouse).drop("written_in_run")


def monthly_snapshot_backfill(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    first_month: int = 199701,
    last_month: int = 199706,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Backfill a range of months from the updated sources, leaving all other months unchanged."""
    sources = Sources.at(spark, source)
    updated_sources = apply_change_feeds(sources)
    in_range = month_key("l_receiptdate").between(first_month, last_month)
    facts = build_fact_rows(
        updated_sources["src_lineitem"].filter(in_range), updated_sources["src_orders"]
    )
    date_dim = build_date_members(spark, calendar).filter(
        month_key("date").between(first_month, last_month)
    )
    restated_df = monthly_rows(daily_rows(facts, date_dim))
    with Warehouse(spark, target).run() as warehouse:
        monthly_table = warehouse.table(MONTHLY_SNAPSHOT)
        monthly_table.create_if_absent(
            lambda: DerivedStar(sources, calendar).monthly_sales_snapshot
        )
        monthly_table.merge(
            date_dim.select(month_key("date").alias(MONTH_KEY_COLUMN)).distinct(),
            restated_df,
        )
    return monthly_table.read()


def _get_or_create_facts(warehouse: Warehouse, sources: Sources) -> DataFrame:
    table = warehouse.table(SALES_FACTS)
    return table.create_if_absent(lambda: DerivedStar(sources).sales_facts).read()
