"""Audit trail for point-in-time reconstruction of the sales fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import parent_period_key
from starmart.functions.measures import total
from starmart.operators.frames import prepare_for_skew_join
from starmart.operators.history import versions
from starmart.plans.facts import FACT_HEADER, build_fact_rows
from starmart.plans.model import SALES_FACTS
from starmart.plans.star import DerivedStar
from starmart.session import run_concurrently, materialize_as_parquet
from starmart.sources.extracts import (
    HEADER_KEY,
    LINE_SCHEMA,
    LINE_KEY,
    Extracts,
    Sources,
)
from starmart.sources.specs import Layout, TableSpec
from starmart.sources.warehouse import Warehouse

ADJUSTMENTS = TableSpec(
    name="sales_adjustments",
    description="The copies of each fact row that an instant's changes added or reversed",
    columns={"changed_at": "timestamp_ntz", "copies": "bigint", **SALES_FACTS.columns},
    required=("changed_at", "copies", *SALES_FACTS.required),
    layout=Layout("change_year", "year(changed_at)"),
)


def build_adjustment_entries(sources: Sources) -> DataFrame:
    """Compute each fact row's net change in `copies` per timestamp of the line and header feeds.

    A fact row is valid while a version of its line overlaps a version of its header. It is posted
    when that overlap begins and reversed when it ends, so no full snapshot is ever built.
    """
    lines, headers, line_feed, header_feed = sources.open(
        "src_lineitem", "src_orders", "cdc_lineitem", "cdc_orders"
    )
    changed_keys = line_feed.select("l_orderkey").union(
        header_feed.select("o_orderkey")
    )
    order_keys = materialize_as_parquet(changed_keys.distinct())
    fact_versions = build_fact_rows(
        _states(lines.select(*LINE_SCHEMA), line_feed, LINE_KEY, order_keys, "line"),
        _states(
            headers.select(*FACT_HEADER), header_feed, HEADER_KEY, order_keys, "header"
        ),
        [
            "greatest(line_from, header_from) AS begins",
            "least(line_to, header_to) AS ends",
        ],
    )
    return (
        fact_versions.filter("coalesce(begins < ends, true)")
        .selectExpr(
            "stack(2, begins, 1, ends, -1) AS (changed_at, copies)",
            *SALES_FACTS.columns,
        )
        .filter("changed_at IS NOT NULL")
        .groupBy("changed_at", *SALES_FACTS.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies <> 0")
    )


def _states(
    df: DataFrame,
    feed: DataFrame,
    key_cols: Sequence[str],
    order_keys: DataFrame,
    prefix: str,
) -> DataFrame:
    """Return all row versions for the given orders.

    Each version is valid from `<prefix>_from` to `<prefix>_to`; null means unbounded.
    """
    affected = df.join(order_keys.toDF(key_cols[0]), key_cols[0], "left_semi")
    first_changes = feed.groupBy(*key_cols).agg(F.min("changed_at").alias("valid_to"))
    initial_versions = affected.join(
        prepare_for_skew_join(first_changes), list(key_cols), "left"
    )
    cdc_versions = versions(
        feed.withColumn("row_key", F.struct(*key_cols)), "row_key", df.columns
    )
    # If the feed adds no versions, Spark drops the union and the result stays partitioned by key.
    return prepare_for_skew_join(
        cdc_versions.unionByName(initial_versions, allowMissingColumns=True)
    ).selectExpr(
        *df.columns, f"valid_from AS {prefix}_from", f"valid_to AS {prefix}_to"
    )


def facts_as_of(
    original_facts: DataFrame, entries: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply entries up to `as_of` to the original facts; return distinct rows with `copies`."""
    effective_entries = entries.filter(f"changed_at <= TIMESTAMP_NTZ'{as_of}'").drop(
        "changed_at"
    )
    return (
        original_facts.withColumn("copies", F.lit(1))
        .unionByName(effective_entries)
        .groupBy(*SALES_FACTS.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )


def compute_restated_monthly_totals(
    original_facts: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute each receipt month's original totals and those after every quarter that adjusted it.

    `quarter_end` is null for the original totals. Both inputs are aggregated first, so the running
    totals process one row per month and quarter.
    """
    quarter_end = "last_day(add_months(trunc(CAST(changed_at AS DATE), 'quarter'), 2))"
    deltas = (
        original_facts.withColumn("copies", F.lit(1))
        .unionByName(entries, allowMissingColumns=True)
        .groupBy(
            parent_period_key("receipt_date_key").alias("receipt_month_key"),
            F.expr(quarter_end).alias("quarter_end"),
        )
        .agg(
            F.sum("copies").alias("fact_change"),
            total("copies * net_sales").alias("net_sales_change"),
        )
    )
    running_window = Window.partitionBy("receipt_month_key").orderBy(
        F.asc_nulls_first("quarter_end")
    )
    return deltas.select(
        "*",
        F.sum("fact_change").over(running_window).alias("fact_count"),
        F.sum("net_sales_change").over(running_window).alias("net_sales"),
    )


def sales_as_reported(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Return monthly net sales as of each quarter end, to explain report restatements.

    Reads the ledger that `sales_adjustment_ledger` wrote to `target`, or derives it from the
    sources if no target is given.
    """
    sources = Sources.at(spark, source)
    entries = (
        Warehouse(spark, target).read(ADJUSTMENTS)
        if target
        else build_adjustment_entries(sources)
    )
    return compute_restated_monthly_totals(DerivedStar(sources).sales_facts, entries)


def sales_adjustment_ledger(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Write all line and header changes as reversal and new entries alongside the fact table."""
    sources = Sources.at(spark, source)
    with Warehouse(spark, target).run() as warehouse:
        facts, ledger = map(warehouse.table, (SALES_FACTS, ADJUSTMENTS))
        run_concurrently(
            spark,
            lambda: facts.create_if_absent(lambda: DerivedStar(sources).sales_facts),
            lambda: ledger.overwrite(build_adjustment_entries(sources)),
        )
    return ledger.read()
