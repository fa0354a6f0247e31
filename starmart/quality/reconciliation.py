"""Reconciliation of amounts between the sources and their downstream layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import (
    all_keys_known,
    month_key,
    coalesce_unknown_key,
    parent_period_key,
)
from starmart.functions.measures import (
    TOTAL_TYPE,
    count_rows,
    net_sales,
    total,
    sum_measures,
)
from starmart.operators.frames import prepare_for_skew_join, union_all
from starmart.plans.star import StagedStar, Star, open_star
from starmart.sources.extracts import Extracts, Sources

LAYER_MEASURES = (
    "source_gross",
    "dropped_gross",
    "multiplied_gross",
    "fact_gross",
    "outside_calendar_gross",
    "daily_gross",
    "monthly_gross",
)


def reconcile_layers(lines: DataFrame, headers: DataFrame, star: Star) -> DataFrame:
    """Return gross sales per receipt month in the source, the fact table and both snapshots.

    Each layer is aggregated independently. If the layers are consistent, every row satisfies
    fact = source - dropped + multiplied, and daily = monthly = fact - outside_calendar.
    """
    month_column = "receipt_month_key"
    header_counts = headers.groupBy(F.col("o_orderkey").alias("l_orderkey")).count()
    source_totals = (
        lines.join(prepare_for_skew_join(header_counts), "l_orderkey", "left")
        .withColumn("facts", F.expr("IF(l_linenumber IS NULL, 0, coalesce(count, 0))"))
        .groupBy(coalesce_unknown_key(month_key("l_receiptdate")).alias(month_column))
        .agg(
            total("l_extendedprice").alias("source_gross"),
            total("l_extendedprice", where="facts = 0").alias("dropped_gross"),
            total("l_extendedprice * (facts - 1)", where="facts > 1").alias(
                "multiplied_gross"
            ),
        )
    )
    is_outside_calendar = all_keys_known("receipt_date_key") & ~star.calendar.holds(
        "receipt_date_key"
    )
    fact_totals = (
        star.sales_facts.withColumn("is_outside", is_outside_calendar)
        .groupBy(parent_period_key("receipt_date_key").alias(month_column))
        .agg(
            total("gross_sales").alias("fact_gross"),
            total("gross_sales", where="is_outside").alias("outside_calendar_gross"),
        )
    )
    daily_totals = star.daily_sales_snapshot.groupBy(
        parent_period_key("receipt_date_key").alias(month_column)
    ).agg(total("gross_sales").alias("daily_gross"))
    monthly_totals = star.monthly_sales_snapshot.groupBy(month_column).agg(
        total("gross_sales").alias("monthly_gross")
    )
    layers = union_all([source_totals, fact_totals, daily_totals, monthly_totals])
    return layers.groupBy(month_column).agg(*sum_measures(*LAYER_MEASURES))


def layer_reconciliation(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Reconcile the extracts with the warehouse at `target`, or with a star derived from them."""
    sources = Sources.at(spark, source)
    star = open_star(spark, target) if target else StagedStar(sources)
    return reconcile_layers(sources["src_lineitem"], sources["src_orders"], star)


def reconcile_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compare the latest header total with the sum of the lines for each order in either table.

    Both sides are aggregated to one row per order before the join.
    """
    line_totals = (
        lines.filter("l_orderkey IS NOT NULL")
        .withColumn("amount", net_sales("l_extendedprice", "l_discount", "l_tax"))
        .groupBy(F.col("l_orderkey").alias("order_num"))
        .agg(
            count_rows().alias("lines"),
            count_rows("amount IS NULL").alias("unpriced"),
            total("amount").alias("billed"),
        )
    )
    header_totals = (
        headers.filter("o_orderkey IS NOT NULL")
        .groupBy(F.col("o_orderkey").alias("order_num"))
        .agg(
            count_rows().alias("headers"),
            F.expr("max(struct(loaded_at, o_totalprice)).o_totalprice AS header_total"),
        )
    )
    return header_totals.join(line_totals, "order_num", "full").selectExpr(
        "order_num",
        "coalesce(headers, 0) AS header_count",
        "coalesce(lines, 0) AS line_count",
        "header_total",
        f"CAST(coalesce(billed, 0) AS {TOTAL_TYPE}) AS lines_total",
        """CASE WHEN headers IS NULL THEN 'no_header'
                WHEN lines IS NULL THEN 'no_lines'
                WHEN header_total IS NULL OR unpriced > 0 THEN 'incomplete'
                WHEN header_total = billed THEN 'match' ELSE 'mismatch' END AS status""",
    )


def order_total_reconciliation(spark: SparkSession, source: Extracts) -> DataFrame:
    """Reconcile each order's billed total with its lines, flagging missing headers or lines."""
    sources = Sources.at(spark, source)
    return reconcile_orders(sources["src_lineitem"], sources["src_orders"])
