"""Sales aggregated by dimension attributes and date roles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import (
    all_keys_known,
    coalesce_unknown_key,
    parent_period_key,
)
from starmart.functions.measures import TOTAL_TYPE, safe_divide, total, sum_measures
from starmart.operators.cubes import cube
from starmart.operators.star import (
    Lookup,
    date_role,
    lookup,
    join_dimensions,
    star_query,
)
from starmart.plans.model import DATE_ROLES, SALES_FACTS, SALES_MEASURES
from starmart.plans.star import StarSource, open_star

DATE_ROLE_MEASURES = {
    "order_date_key": "ordered_net_sales",
    "commit_date_key": "committed_net_sales",
    "ship_date_key": "shipped_net_sales",
    "receipt_date_key": "received_net_sales",
}


def sales_by_attributes(
    spark: SparkSession,
    source: StarSource,
    by: Sequence[str] = ("customer.nation", "part.manufacturer", "ship_date.year"),
    measures: Sequence[str] = SALES_MEASURES,
) -> DataFrame:
    """Count fact rows and sum their measures, grouped by any dimension or date role attributes.

    Each entry in `by` is either a fact column or `<role>.<attribute>`, where the role is a foreign
    key name without the `_key` suffix. The latter form is returned as `<role>_<attribute>`.
    """
    star = open_star(spark, source)
    attributes_by_key = defaultdict(dict)
    for role, attribute in (name.split(".") for name in by if "." in name):
        if f"{role}_key" not in SALES_FACTS.foreign_keys:
            raise ValueError(f"the sales fact has no {role}_key")
        attributes_by_key[f"{role}_key"][f"{role}_{attribute}"] = attribute
    lookups = [
        Lookup(
            key,
            star[SALES_FACTS.foreign_keys[key]],
            attributes,
            bounded=key in DATE_ROLES,
        )
        for key, attributes in attributes_by_key.items()
    ]
    group_cols = [name.replace(".", "_") for name in by]
    return star_query(
        star.sales_facts, lookups, group_cols, measures, count_as="line_count"
    )


def sales_by_region(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate line count, units, gross sales and net sales by customer region."""
    region_sales_df = sales_by_attributes(spark, source, by=["customer.region"])
    return region_sales_df.withColumnRenamed("customer_region", "region")


def sales_cube(spark: SparkSession, source: StarSource) -> DataFrame:
    """Build a cube of sales and exact order counts by region, manufacturer and order year.

    `rolled_up` is a bitmask of the rolled-up attributes: 4 = region, 2 = manufacturer, 1 = year.
    """
    star = open_star(spark, source)
    attributes = ["region", "manufacturer", "order_year"]
    enriched_df = join_dimensions(
        star.sales_facts,
        date_role("order_date_key", star.date_dim, order_year="year"),
        lookup("customer_key", star.customers_dim, "region"),
        lookup("part_key", star.parts_dim, "manufacturer"),
    )
    measures = ["gross_sales", "net_sales"]
    count_exprs = ["row_count AS line_count", "distinct_count AS order_count"]
    cube_df = cube(enriched_df, attributes, measures, distinct="order_num")
    return cube_df.selectExpr("rolled_up", *attributes, *count_exprs, *measures)


def sales_by_date_role(spark: SparkSession, source: StarSource) -> DataFrame:
    """Sum monthly ordered, committed, shipped and received net sales, with the book-to-bill ratio.

    For each role, dates that are unknown or outside the calendar map to the unknown month.
    """
    star = open_star(spark, source)
    month_key_expr = F.when(
        star.calendar.holds("date_key"), parent_period_key("date_key")
    )
    role_sales_df = (
        star.sales_facts.unpivot(
            "net_sales", list(DATE_ROLE_MEASURES), "role", "date_key"
        )
        .groupBy("role", coalesce_unknown_key(month_key_expr).alias("month_key"))
        .agg(*sum_measures("net_sales"))
    )
    agg_exprs = (
        total("net_sales", where=f"role = '{role}'").alias(measure)
        for role, measure in DATE_ROLE_MEASURES.items()
    )
    book_to_bill = F.when(
        all_keys_known("month_key"),
        safe_divide("ordered_net_sales", "shipped_net_sales"),
    )
    return (
        star.month_dim.selectExpr("key AS month_key")
        .unionByName(role_sales_df, allowMissingColumns=True)
        .groupBy("month_key")
        .agg(*agg_exprs)
        .withColumn("book_to_bill", book_to_bill)
    )


def sales_by_calendar_day(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the full date dimension with sales totals by receipt date."""
    star = open_star(spark, source)
    return _join_sales_to_calendar(star.date_dim, star.daily_sales, "receipt_date_key")


def sales_by_calendar_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the full month dimension with sales totals by receipt month."""
    star = open_star(spark, source)
    return _join_sales_to_calendar(
        star.month_dim, star.monthly_sales, "receipt_month_key"
    )


def _join_sales_to_calendar(
    calendar_dim: DataFrame, snapshot_df: DataFrame, period_col: str
) -> DataFrame:
    totals_df = snapshot_df.groupBy(F.col(period_col).alias("key")).agg(
        *sum_measures(*SALES_MEASURES)
    )
    return calendar_dim.join(F.broadcast(totals_df), "key", "left").fillna(
        0, list(SALES_MEASURES)
    )


def gross_to_net_bridge(spark: SparkSession, source: StarSource) -> DataFrame:
    """Reconcile gross to net sales per order month, exact to the cent.

    `rounding` is the residual that arises because net sales are rounded once per line, while
    each adjustment is rounded separately.
    """
    priced_not_returned = "net_sales IS NOT NULL AND is_returned = 0"
    adjustments = {
        "unpriced_gross": total("gross_sales", "net_sales IS NULL"),
        "returned_gross": total(
            "gross_sales", "net_sales IS NOT NULL AND is_returned = 1"
        ),
        "discounts": total("round(gross_sales * discount, 2)", priced_not_returned),
        "taxes": total(
            "round(gross_sales * (1 - discount) * tax, 2)", priced_not_returned
        ),
    }
    expected_net_sql = (
        "gross_sales - unpriced_gross - returned_gross - discounts + taxes"
    )
    return (
        open_star(spark, source)
        .sales_facts.groupBy(
            parent_period_key("order_date_key").alias("order_month_key")
        )
        .agg(
            *sum_measures("gross_sales", "net_sales"),
            *(adjustments[name].alias(name) for name in adjustments),
        )
        .selectExpr(
            "order_month_key",
            "gross_sales",
            *adjustments,
            f"CAST(net_sales - ({expected_net_sql}) AS {TOTAL_TYPE}) AS rounding",
            "net_sales",
        )
    )
