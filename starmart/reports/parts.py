"""Sales, returns and coverage of the part catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY, year_from_key, all_keys_known
from starmart.functions.measures import safe_divide, sum_measures
from starmart.operators.frames import join_null_safe
from starmart.operators.ordered import add_window_columns, assign_range_slices
from starmart.operators.star import date_role, lookup, join_dimensions, star_query
from starmart.plans.star import StarSource, open_star
from starmart.session import materialize

HIERARCHY = ("manufacturer", "brand", "type")


def part_hierarchy_rollup(spark: SparkSession, source: StarSource) -> DataFrame:
    """Roll up sales by manufacturer, brand and type, with each row's share of its parent total."""
    star = open_star(spark, source)
    measures = ["num_parts", "net_sales"]
    hierarchy_lookup = lookup("part_key", star.parts_dim, *HIERARCHY)
    rollup_df = materialize(
        star_query(star.sales_facts, [hierarchy_lookup], HIERARCHY, measures)
        .rollup(*HIERARCHY)
        .agg(
            F.expr(f"{len(HIERARCHY)} - bit_count(grouping_id()) AS depth"),
            *sum_measures(*measures),
        )
    )
    parent_path = [
        f"IF(depth > {level}, {name}, NULL)" for level, name in enumerate(HIERARCHY, 1)
    ]
    children_df = rollup_df.selectExpr(
        "*", f"array({', '.join(parent_path)}) AS parent"
    )
    parents_df = rollup_df.selectExpr(
        "depth + 1 AS depth",
        f"array({', '.join(HIERARCHY)}) AS parent",
        "net_sales AS whole",
    )
    return join_null_safe(children_df, parents_df, ["depth", "parent"], "left").select(
        "depth",
        *HIERARCHY,
        *measures,
        safe_divide("net_sales", "whole").alias("share_of_parent"),
    )


def return_rates(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute return rates by units and by gross sales, per part type and receipt quarter."""
    star = open_star(spark, source)
    quarterly_df = star_query(
        star.monthly_sales_snapshot.filter(all_keys_known("receipt_month_key")),
        [
            date_role(
                "receipt_month_key", star.month_dim, year="year", quarter="quarter"
            ),
            lookup("part_key", star.parts_dim, "type"),
        ],
        by=["type", "year", "quarter"],
        measures=["num_parts", "num_parts_returned", "gross_sales", "sales_returned"],
    )
    return quarterly_df.withColumns(
        {
            "unit_return_rate": safe_divide("num_parts_returned", "num_parts"),
            "value_return_rate": safe_divide("sales_returned", "gross_sales"),
        }
    )


def parts_abc_classes(
    spark: SparkSession, source: StarSource, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank parts with positive net sales and assign each an ABC class.

    The class depends on the cumulative sales share of all higher-ranked parts.
    """
    part_sales_df = materialize(
        open_star(spark, source)
        .sales_facts.filter(all_keys_known("part_key"))
        .groupBy("part_key")
        .agg(*sum_measures("net_sales"))
        .filter("net_sales > 0")
    )
    sort_cols = ["descending", "part_key"]
    ranked_df = add_window_columns(
        assign_range_slices(
            part_sales_df.selectExpr("*", "0 - net_sales AS descending"), sort_cols
        ),
        [],
        sort_cols,
        running={"position": "1", "cumulative_net_sales": "net_sales"},
    )
    preceding_sales_sql = "(cumulative_net_sales - net_sales) * 100"
    abc_class = f"""CASE WHEN {preceding_sales_sql} < whole * {a_percent} THEN 'A'
                         WHEN {preceding_sales_sql} < whole * {b_percent} THEN 'B' ELSE 'C' END"""
    return ranked_df.withColumn(
        "whole", part_sales_df.select(F.sum("net_sales")).scalar()
    ).select(
        "part_key",
        "net_sales",
        "position",
        "cumulative_net_sales",
        safe_divide("cumulative_net_sales", "whole").alias("cumulative_share"),
        F.expr(abc_class).alias("abc_class"),
    )


def unsold_parts(
    spark: SparkSession, source: StarSource, year: int = 1998
) -> DataFrame:
    """List the parts each region did not order in `year`, with the latest prior order date."""
    star = open_star(spark, source)
    customers_df = star.customers_dim.filter(all_keys_known("key"))
    facts_df = star.sales_facts.filter(year_from_key("order_date_key") <= year)
    last_orders_df = (
        join_dimensions(facts_df, lookup("customer_key", customers_df, "region"))
        .groupBy("part_key", "region")
        .agg(F.max("order_date_key").alias("day"))
    )
    # Regions are a small fixed set, so a per-part map of region to last order date stays small.
    region_entries_sql = "collect_list(IF(region IS NULL, NULL, struct(region, day)))"
    part_orders_df = last_orders_df.groupBy("part_key").agg(
        F.expr(f"map_from_entries({region_entries_sql}) AS last_orders"),
        F.expr(f"max(day) div 10000 = {year} AS is_sold"),
    )
    return (
        star.parts_dim.filter(all_keys_known("key"))
        .selectExpr("key AS part_key", "brand")
        .join(part_orders_df, "part_key", "left")
        .withColumn("regions", customers_df.select(F.collect_set("region")).scalar())
        .withColumn("region", F.explode("regions"))
        .selectExpr(
            "region",
            "part_key",
            "brand",
            f"coalesce(last_orders[region], {UNKNOWN_KEY}) AS last_order_date_key",
            "coalesce(is_sold, false) AS sold_elsewhere",
        )
        .filter(year_from_key("last_order_date_key") < year)
    )
