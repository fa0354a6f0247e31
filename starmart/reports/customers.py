"""Customer activity, ranking and retention.

Per-customer window functions run after aggregating to days or months, so even the largest
customer's window partition is bounded by the length of the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import (
    date_key,
    date_from_key,
    year_from_key,
    all_keys_known,
    month_key_from_index,
    month_index,
)
from starmart.functions.measures import (
    TOTAL_TYPE,
    count_rows,
    safe_divide,
    sum_measures,
)
from starmart.operators.frames import join_null_safe, union_all
from starmart.operators.ordered import add_quantile_scores, top_per_group
from starmart.operators.snapshots import add_empty_periods, sum_by_grain
from starmart.plans.model import SALES_MEASURES
from starmart.plans.star import Star, StarSource, get_attributable_facts, open_star
from starmart.session import materialize


def customer_daily_sales(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return sales per customer and receipt day, with trailing sums and days since last receipt."""
    grain = ["customer_key", "receipt_date_key"]
    sales = open_star(spark, source).daily_sales.filter(all_keys_known(*grain))
    daily_totals = sum_by_grain(sales, grain, SALES_MEASURES).withColumn(
        "day", F.unix_date(date_from_key("receipt_date_key"))
    )
    customer_window = Window.partitionBy("customer_key").orderBy("day")
    ytd_window = Window.partitionBy(
        "customer_key", year_from_key("receipt_date_key")
    ).orderBy("day")
    return daily_totals.select(
        *grain,
        *SALES_MEASURES,
        F.sum("net_sales")
        .over(customer_window.rangeBetween(-27, 0))
        .alias("net_sales_28d"),
        F.sum("net_sales").over(ytd_window).alias("net_sales_ytd"),
        (F.col("day") - F.lag("day").over(customer_window)).alias(
            "days_since_previous"
        ),
    )


def customer_month_status(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each customer's lifecycle status for every month since their first receipt."""
    star = open_star(spark, source)
    grain = ["customer_key", "receipt_month_key"]
    customer_window = Window.partitionBy("customer_key").orderBy("active")
    last_month = month_index(str(star.calendar.last_month))
    active_months = (
        sum_by_grain(
            star.monthly_sales.filter(all_keys_known(*grain)), grain, ["net_sales"]
        )
        .withColumn("active", month_index("receipt_month_key"))
        .withColumns(
            {
                "lifetime_net_sales": F.sum("net_sales").over(customer_window),
                "active_before": F.lag("active").over(customer_window),
                "quiet_until": F.coalesce(
                    F.lead("active").over(customer_window) - 1, last_month
                ),
            }
        )
    )
    status = """CASE WHEN month > active + 1 THEN 'idle'
                     WHEN month = active + 1 THEN 'lapsed'
                     WHEN active_before IS NULL THEN 'new'
                     WHEN active_before = active - 1 THEN 'retained' ELSE 'reactivated' END"""
    return (
        active_months.withColumn(
            "month", F.expr("explode(sequence(active, quiet_until))")
        )
        .withColumn("month_key", month_key_from_index("month"))
        .selectExpr(
            "customer_key",
            "month_key",
            f"CAST(IF(month = active, net_sales, 0) AS {TOTAL_TYPE}) AS net_sales",
            "lifetime_net_sales",
            f"{status} AS status",
            "month - active AS months_since_active",
        )
    )


def top_customers_per_nation(
    spark: SparkSession, source: StarSource, top: int = 10
) -> DataFrame:
    """Return the top customers per nation and order year, with their share of its net sales."""
    star = open_star(spark, source)
    group_keys = ["region", "nation", "order_year"]
    customers = star.customers_dim.selectExpr(
        "key AS customer_key", "name", "nation", "region"
    )
    customer_sales = materialize(
        get_attributable_facts(star)
        .groupBy("customer_key", year_from_key("order_date_key").alias("order_year"))
        .agg(*sum_measures("net_sales"))
        .join(customers, "customer_key")
    )
    ranked = top_per_group(
        customer_sales, group_keys, [F.desc("net_sales"), "customer_key"], top
    )
    nation_sales = customer_sales.groupBy(*group_keys).agg(
        F.sum("net_sales").alias("nation_net_sales")
    )
    return join_null_safe(ranked, nation_sales, group_keys).select(
        *group_keys,
        "position",
        "customer_key",
        "name",
        "net_sales",
        safe_divide("net_sales", "nation_net_sales").alias("share_of_nation"),
    )


def compute_rfm_measures(star: Star) -> DataFrame:
    """Compute recency (as of the calendar end), order count and net sales per buying customer."""
    orders = (
        get_attributable_facts(star)
        .groupBy("customer_key", "order_num")
        .agg(
            F.max("order_date_key").alias("order_date_key"), *sum_measures("net_sales")
        )
    )
    last_order_date = F.max(date_from_key("order_date_key"))
    return orders.groupBy("customer_key").agg(
        F.datediff(F.lit(star.calendar.end), last_order_date).alias("recency_days"),
        count_rows().alias("order_count"),
        *sum_measures("net_sales"),
    )


def customer_rfm_scores(
    spark: SparkSession, source: StarSource, levels: int = 5
) -> DataFrame:
    """Score each buying customer from 1 to `levels` on recency, frequency and net sales."""
    score_exprs = {
        "recency_score": "-recency_days",
        "frequency_score": "order_count",
        "monetary_score": "net_sales",
    }
    return add_quantile_scores(
        compute_rfm_measures(open_star(spark, source)), score_exprs, levels
    )


def customer_cohort_retention(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return monthly retention and net sales for customer cohorts defined by first order month."""
    star = open_star(spark, source)
    activity = (
        get_attributable_facts(star)
        .groupBy("customer_key", month_index("order_date_key div 100").alias("month"))
        .agg(*sum_measures("net_sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_key")))
        .groupBy("cohort", "month")
        .agg(count_rows().alias("customers"), *sum_measures("net_sales"))
    )
    cohort_months = F.sequence("cohort", month_index(str(star.calendar.last_month)))
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    return (
        add_empty_periods(activity, "cohort", "month", cohort_months)
        .groupBy("cohort", "month")
        .agg(
            F.expr("coalesce(sum(customers), 0) AS active_customers"),
            *sum_measures("net_sales"),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            month_key_from_index("cohort").alias("cohort_month_key"),
            F.expr("month - cohort AS months_since_first"),
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            "net_sales",
        )
    )


def active_customers_rolling(
    spark: SparkSession, source: StarSource, spans: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """Return exact daily counts of the customers who ordered within each trailing span of days.

    Each order date starts an interval that ends after the span or at the customer's next order.
    These intervals never overlap, so a running sum of starts minus ends counts distinct customers.
    """
    star = open_star(spark, source)
    order_days = (
        get_attributable_facts(star)
        .select("customer_key", "order_date_key")
        .distinct()
        .withColumn("day", date_from_key("order_date_key"))
        .selectExpr(
            "day", "lead(day) OVER (PARTITION BY customer_key ORDER BY day) AS next_day"
        )
    )
    interval_ends = ", ".join(
        f"{span}, least(day + {span}, next_day)" for span in spans
    )
    events = order_days.selectExpr(
        f"explode(map(0, day, {interval_ends})) AS (span, date)"
    )
    daily_deltas = (
        union_all([events, star.calendar.days(spark)])
        .filter(F.col("date") <= star.calendar.end)
        .groupBy("date")
        .agg(
            *(
                F.expr(f"count_if(span = 0) - count_if(span = {n}) AS change_{n}")
                for n in spans
            )
        )
    )
    return daily_deltas.select(
        date_key("date").alias("date_key"),
        *(
            F.expr(f"sum(change_{span}) OVER (ORDER BY date) AS active_{span}d")
            for span in spans
        ),
    )
