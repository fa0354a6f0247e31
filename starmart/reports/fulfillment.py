"""Order fulfillment reports: milestones, open backlog and delivery performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import (
    UNKNOWN_KEY,
    date_key,
    days_between,
    date_from_key,
    year_from_key,
    all_keys_known,
    coalesce_unknown_key,
)
from starmart.functions.measures import count_rows, safe_divide, sum_measures
from starmart.operators.snapshots import add_empty_periods
from starmart.operators.star import lookup, join_dimensions
from starmart.plans.model import DATE_ROLES
from starmart.plans.star import StarSource, open_star


def order_fulfillment_snapshot(spark: SparkSession, source: StarSource) -> DataFrame:
    """Build an accumulating snapshot of order milestones, from first shipment to full receipt.

    An order with conflicting headers has one row per distinct customer and order date.
    """
    first_ship_key = F.expr(f"min(nullif(ship_date_key, {UNKNOWN_KEY}))")
    completed_key = F.when(
        F.every(all_keys_known("receipt_date_key")), F.max("receipt_date_key")
    )
    orders = (
        open_star(spark, source)
        .sales_facts.groupBy("order_num", "customer_key", "order_date_key")
        .agg(
            count_rows().alias("line_count"),
            F.sum("is_fulfilled").alias("fulfilled_lines"),
            F.sum("is_returned").alias("returned_lines"),
            *sum_measures("net_sales"),
            coalesce_unknown_key(first_ship_key).alias("first_ship_date_key"),
            coalesce_unknown_key(completed_key).alias("completed_date_key"),
        )
    )
    status = """CASE fulfilled_lines WHEN line_count THEN 'fulfilled' WHEN 0 THEN 'open'
                ELSE 'partial' END"""
    return orders.withColumns(
        {
            "days_to_complete": days_between("order_date_key", "completed_date_key"),
            "status": F.expr(status),
        }
    )


def open_backlog_daily(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the daily backlog of ordered but unshipped lines per customer region.

    A line is added to the balance on its order date and subtracted on its ship date, so it needs
    at most two deltas however long it stays open. A line shipped on or before its order date is
    added and subtracted on the same day.
    """
    star = open_star(spark, source)
    order_lines = star.sales_facts.filter(all_keys_known("order_date_key")).withColumn(
        "left_on",
        F.when(
            all_keys_known("ship_date_key"),
            F.greatest("ship_date_key", "order_date_key"),
        ),
    )
    measures = ("open_lines", "open_parts", "open_gross_sales")
    aggregations = [
        F.expr("coalesce(sum(open_lines), 0) AS open_lines"),
        *sum_measures(*measures[1:]),
    ]
    daily_deltas = (
        join_dimensions(
            order_lines, lookup("customer_key", star.customers_dim, "region")
        )
        .selectExpr(
            "region",
            f"""stack(2, order_date_key, 1, num_parts, gross_sales,
                         left_on, -1, -num_parts, -gross_sales) AS (day, {", ".join(measures)})""",
        )
        .filter("day IS NOT NULL")
        .groupBy("region", F.expr(f"greatest(day, {star.calendar.first_key}) AS day"))
        .agg(*aggregations)
        .withColumn("day", date_from_key("day"))
    )
    region_window = Window.partitionBy("region").orderBy("date_key")
    return (
        add_empty_periods(daily_deltas, "region", "day", star.calendar.all_days())
        .groupBy("region", date_key("day").alias("date_key"))
        .agg(*aggregations)
        .filter(star.calendar.holds("date_key"))
        .select(
            "date_key",
            "region",
            *(F.sum(name).over(region_window).alias(name) for name in measures),
        )
    )


def delivery_performance(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return on-time rate, days to ship and exact lead-time percentiles per nation and order year.

    Only facts with all four dates in the calendar are included. Percentiles are computed from a
    histogram of whole days, which avoids sorting or holding a nation's lines in one partition.
    """
    star = open_star(spark, source)
    group_keys = ["region", "nation", "order_year"]
    facts_in_calendar = star.sales_facts.filter(star.calendar.holds(*DATE_ROLES))
    histogram = (
        join_dimensions(
            facts_in_calendar,
            lookup("customer_key", star.customers_dim, "region", "nation"),
        )
        .withColumn("order_year", year_from_key("order_date_key"))
        .groupBy(
            *group_keys,
            days_between("order_date_key", "receipt_date_key").alias("lead_days"),
        )
        .agg(
            count_rows().alias("lines"),
            count_rows("receipt_date_key <= commit_date_key").alias("on_time"),
            F.sum(days_between("order_date_key", "ship_date_key")).alias(
                "days_to_ship"
            ),
        )
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("lines").over(group_window.orderBy("lead_days")),
            "all_lines": F.sum("lines").over(group_window),
        }
    )

    def lead_days_percentile(percent: int) -> Column:
        return F.expr(
            f"min(lead_days) FILTER (WHERE reached * 100 >= all_lines * {percent})"
        )

    return cumulative.groupBy(*group_keys).agg(
        F.sum("lines").alias("line_count"),
        safe_divide("sum(on_time)", "sum(lines)").alias("on_time_rate"),
        safe_divide("sum(days_to_ship)", "sum(lines)").alias("mean_days_to_ship"),
        lead_days_percentile(50).alias("median_lead_days"),
        lead_days_percentile(90).alias("p90_lead_days"),
    )
