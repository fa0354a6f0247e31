"""Forecast one year of monthly net sales per region from prior years."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import all_keys_known, month_key
from starmart.operators.snapshots import sum_by_grain
from starmart.plans.star import StarSource, open_star
from starmart.reports.periods import build_monthly_series
from starmart.session import materialize

# Annual exponential decay factors for weighting months in the trend and in a region's share.
TREND_DECAY = 0.8
SHARE_DECAY = 0.5

# The slope is damped when the history's time variance, in years squared, is below this floor.
MIN_TIME_VARIANCE = 0.25


def forecast_year(series: DataFrame, year: int) -> DataFrame:
    """Forecast each month of `year` from gap-free series of `region`, `month` and `net_sales`.

    A single region's series is too noisy, so trend and seasonality are fitted to the total across
    regions and then allocated by each region's recent share. Months from `year` onward are excluded
    from the fit. The input has only months x regions rows, regardless of the number of facts.
    """
    regional_df = materialize(series).selectExpr(
        "*",
        f"IF(year(month) < {year}, CAST(net_sales AS DOUBLE), NULL) AS sales",
        f"months_between(DATE'{year}-01-01', month) / 12 AS age",
    )
    total_forecast = _fit_trend_and_seasonality(
        regional_df.groupBy("month", "age").agg(F.sum("sales").alias("sales"))
    )
    weighted_sales_expr = f"sales * pow({SHARE_DECAY}, age)"
    share_expr = f"try_divide(sum({weighted_sales_expr}) OVER (PARTITION BY region), sum({weighted_sales_expr}) OVER ())"
    return (
        regional_df.selectExpr("*", f"{share_expr} AS share")
        .filter(f"year(month) = {year}")
        .join(F.broadcast(total_forecast), "month")
        .selectExpr(
            *series.columns, "coalesce(round(share * expected, 2), 0) AS forecast"
        )
    )


def monthly_sales_forecast(
    spark: SparkSession, source: StarSource, year: int = 1998
) -> DataFrame:
    """Return forecast and actual monthly net sales for each region in `year`."""
    star = open_star(spark, source)
    known_customers = star.customers_dim.filter(all_keys_known("key"))
    customer_sales = sum_by_grain(
        star.monthly_sales.filter(all_keys_known("customer_key")),
        ["customer_key", "receipt_month_key"],
        ["net_sales"],
    )
    sales = customer_sales.join(
        known_customers, F.expr("customer_key = key"), "left_semi"
    )
    has_history = f"any(has_rows AND year(month) < {year}) OVER (PARTITION BY region)"
    series = build_monthly_series(
        sales, known_customers, replace(star.calendar, end=date(year, 12, 31))
    )
    series_with_history = series.withColumn("has_history", F.expr(has_history)).filter(
        "has_history"
    )
    return forecast_year(series_with_history, year).select(
        "region",
        month_key("month").alias("month_key"),
        F.col("net_sales").alias("actual_net_sales"),
        F.col("forecast").alias("forecast_net_sales"),
    )


def _fit_trend_and_seasonality(monthly_df: DataFrame) -> DataFrame:
    """Compute `expected` monthly sales as a linear trend times a month-of-year seasonal factor.

    The factors are estimated from an initial trend, which is then refitted to deseasonalized sales.
    """
    in_training_period = (
        "sales IS NOT NULL AND age <= max(IF(sales <> 0, age, NULL)) OVER ()"
    )
    weight_expr = f"IF({in_training_period}, pow({TREND_DECAY}, age), NULL)"
    weighted_df = monthly_df.selectExpr("*", f"{weight_expr} AS weight")
    month_window = "OVER (PARTITION BY month(month))"
    seasonal_factor_expr = f"try_divide(sum(weight * sales) {month_window}, sum(weight * trend) {month_window})"
    seasonal_df = _with_trend(weighted_df, "sales").withColumn(
        "season", F.expr(f"coalesce({seasonal_factor_expr}, 1)")
    )
    deseasonalized_df = _with_trend(
        seasonal_df, "coalesce(try_divide(sales, season), trend)"
    )
    return deseasonalized_df.selectExpr("month", "trend * season AS expected")


def _with_trend(monthly_df: DataFrame, level_expr: str) -> DataFrame:
    """Set `trend` to the weighted least-squares fit of `level_expr` against `age`."""

    def weighted_mean(expr: str) -> str:
        return f"try_divide(sum(weight * {expr}) OVER (), sum(weight) OVER ())"

    centred_df = monthly_df.withColumns(
        {"time": F.expr(f"{weighted_mean('age')} - age"), "level": F.expr(level_expr)}
    )
    slope_expr = f"{weighted_mean('time * level')} / greatest({weighted_mean('time * time')}, {MIN_TIME_VARIANCE})"
    return centred_df.withColumn(
        "trend", F.expr(f"{weighted_mean('level')} + {slope_expr} * time")
    )
