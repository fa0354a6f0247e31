"""Time-series sales reports: weekly, year over year, and restatements of closed months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import all_keys_known, month_key, parent_period_key
from starmart.functions.measures import count_rows, safe_divide, total, sum_measures
from starmart.operators.calendars import Calendar
from starmart.operators.snapshots import add_empty_periods
from starmart.operators.star import lookup, star_query
from starmart.plans.facts import build_fact_rows
from starmart.plans.model import DEFAULT_CALENDAR
from starmart.plans.star import StarSource, open_star
from starmart.sources.extracts import Extracts, Sources


def weekly_sales(spark: SparkSession, source: StarSource) -> DataFrame:
    """Sum net sales by ISO receipt week, with a weekday/weekend split and week-over-week change.

    An ISO week belongs to the year of its Thursday, so weeks are not split at year boundaries.
    """
    star = open_star(spark, source)
    nonzero_sales_df = star.daily_sales.filter("net_sales <> 0")
    daily_df = nonzero_sales_df.groupBy(F.col("receipt_date_key").alias("key")).agg(
        *sum_measures("net_sales")
    )
    weekly_df = (
        star.date_dim.filter(all_keys_known("key"))
        .join(F.broadcast(daily_df), "key", "left")
        .groupBy(F.expr("date_sub(date, weekday(date)) AS week_start"))
        .agg(
            count_rows().cast("int").alias("calendar_days"),
            *sum_measures("net_sales"),
            total("net_sales", where="NOT is_weekend").alias("weekday_net_sales"),
            total("net_sales", where="is_weekend").alias("weekend_net_sales"),
        )
    )
    return weekly_df.selectExpr(
        "year(week_start + 3) AS iso_year",
        "weekofyear(week_start) AS iso_week",
        "*",
        "net_sales - lag(net_sales) OVER (ORDER BY week_start) AS change_from_previous",
    )


def build_monthly_series(
    monthly_df: DataFrame, customers_dim: DataFrame, calendar: Calendar
) -> DataFrame:
    """Sum net sales by `region` and `month` (month start date), including months with no sales."""
    totals_df = star_query(
        monthly_df.filter(all_keys_known("receipt_month_key")),
        [lookup("customer_key", customers_dim, "region")],
        ["region", "receipt_month_key"],
        ["net_sales"],
    ).selectExpr(
        "*", "make_date(receipt_month_key div 100, receipt_month_key % 100, 1) AS month"
    )
    dense_df = add_empty_periods(totals_df, "region", "month", calendar.all_months())
    return dense_df.groupBy("region", "month").agg(
        *sum_measures("net_sales"), F.expr("count(net_sales) > 0 AS has_rows")
    )


def sales_year_over_year(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute monthly net sales by region, with daily average, YTD total and YoY growth."""
    star = open_star(spark, source)
    ytd_window = Window.partitionBy("region", F.year("month")).orderBy("month")
    region_window = Window.partitionBy("region").orderBy("month")
    monthly_df = build_monthly_series(
        star.monthly_sales_snapshot, star.customers_dim, star.calendar
    ).select(
        "region",
        month_key("month").alias("month_key"),
        "net_sales",
        safe_divide("net_sales", "day(last_day(month))").alias("net_sales_per_day"),
        F.sum("net_sales").over(ytd_window).alias("net_sales_ytd"),
        F.lag("net_sales", 12).over(region_window).alias("prior_year_net_sales"),
    )
    growth = safe_divide("net_sales - prior_year_net_sales", "prior_year_net_sales")
    return monthly_df.withColumn("growth", growth)


def late_rows_restatement(
    spark: SparkSession,
    source: Extracts,
    closing_day: int = 6,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Report how much late-arriving facts restated each receipt month after its close.

    A month closes at the start of `closing_day` of the following month. A fact's arrival time is
    the later of its line and header load times, which only the extracts in `source` record.
    """
    sources = Sources.at(spark, source)
    facts_df = build_fact_rows(
        sources["src_lineitem"],
        sources["src_orders"].withColumnRenamed("loaded_at", "header_loaded_at"),
        carry=[
            "greatest(loaded_at, header_loaded_at) AS arrived_at",
            f"CAST(last_day(l_receiptdate) + {closing_day} AS timestamp_ntz) AS closed_at",
        ],
    )
    return (
        facts_df.filter(calendar.holds("receipt_date_key"))
        .groupBy(parent_period_key("receipt_date_key").alias("receipt_month_key"))
        .agg(
            count_rows().alias("fact_count"),
            count_rows("arrived_at >= closed_at").alias("late_facts"),
            total("net_sales", where="arrived_at < closed_at").alias(
                "net_sales_at_close"
            ),
            total("net_sales").alias("net_sales_final"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
