"""Approximate quantiles and heavy hitters using bounded-size summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import count_rows, sum_measures
from starmart.operators.frequencies import find_heavy_hitters
from starmart.operators.star import lookup, join_dimensions
from starmart.plans.star import StarSource, open_star

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000


def approx_order_value_quantiles(
    spark: SparkSession,
    source: StarSource,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of net sales per order by customer region, without interpolation."""
    star = open_star(spark, source)
    orders = star.sales_facts.groupBy("order_num", "customer_key").agg(
        *sum_measures("net_sales")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("net_sales", fractions, QUANTILE_ACCURACY)
    return (
        join_dimensions(orders, lookup("customer_key", star.customers_dim, "region"))
        .groupBy("region")
        .agg(
            count_rows().alias("order_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("values"),
        )
        .selectExpr("*", "explode(values) AS (percentile, order_value)")
        .select("region", "percentile", "order_count", "order_value")
    )


def approx_heavy_keys(
    spark: SparkSession, source: StarSource, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among the fact table's customer, part and receipt date keys."""
    facts = open_star(spark, source).sales_facts
    hot_keys = find_heavy_hitters(
        facts, ["customer_key", "part_key", "receipt_date_key"], min_share
    )
    return hot_keys.withColumnsRenamed(
        {"row_count": "count_estimate", "total_rows": "total_facts"}
    )
