"""Periodic snapshots: measures summed by period and dimension keys, with calendar gaps filled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY, parent_period_key
from starmart.functions.measures import MONEY_TYPE, sum_measures


def sum_by_grain(
    df: DataFrame,
    grain: Sequence[str],
    measures: Sequence[str],
    clustered: bool = False,
) -> DataFrame:
    """Aggregate to the given grain with exact sums, returning 0 instead of null.

    If `clustered`, the input is range-partitioned by the grain, so the result can be written by
    its first column without a second shuffle. This suits persisted input with few rows per group:
    the input is read twice to sample range boundaries, and there is no map-side aggregation.
    """
    if clustered:
        df = _repartition_by_grain(df, grain, measures)
    return df.groupBy(*grain).agg(*sum_measures(*measures))


def _repartition_by_grain(
    df: DataFrame, grain: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Range-partition by the grain, downcasting measures for the shuffle where that is lossless.

    Decimals over 18 digits take three times the space, so only rows that need them keep them.
    """
    downcast_exprs = {name: f"try_cast({name} AS {MONEY_TYPE})" for name in measures}
    is_lossless = " AND ".join(
        f"{name} <=> {expr}" for name, expr in downcast_exprs.items()
    )
    return (
        df.selectExpr(
            *grain,
            *(f"{expr} AS {name}" for name, expr in downcast_exprs.items()),
            f"IF({is_lossless}, NULL, struct({', '.join(measures)})) AS _wide",
        )
        .repartitionByRange(*grain)
        .selectExpr(
            *grain, *(f"coalesce(_wide.{name}, {name}) AS {name}" for name in measures)
        )
    )


def build_zero_rows(
    periods_df: DataFrame, dimension_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Build one row per period with zero measures and unknown dimension keys."""
    return periods_df.selectExpr(
        "*",
        *(f"{UNKNOWN_KEY}L AS {key_col}" for key_col in dimension_keys),
        *(f"0 AS {measure}" for measure in measures),
    )


def fill_calendar(
    df: DataFrame,
    calendar_dim: DataFrame,
    period_col: str,
    dimension_keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Filter to periods in the calendar and add a zero row for each period with no data.

    An outer join to the calendar would be equivalent, but would shuffle every row onto a few
    thousand keys and all undated rows into one task. This shuffles only the distinct periods.
    """
    periods_df = calendar_dim.selectExpr(f"key AS {period_col}")
    in_calendar_df = df.join(F.broadcast(periods_df), period_col, "left_semi")
    # If the calendar is a union, an anti join would be pushed into each branch and run twice.
    present_periods_df = (
        in_calendar_df.select(period_col)
        .distinct()
        .withColumn("is_filled", F.lit(True))
    )
    missing_periods_df = periods_df.join(
        F.broadcast(present_periods_df), period_col, "left"
    ).filter("is_filled IS NULL")
    zero_rows_df = build_zero_rows(
        missing_periods_df.select(period_col), dimension_keys, measures
    )
    return in_calendar_df.select(period_col, *dimension_keys, *measures).unionByName(
        zero_rows_df
    )


def sum_on_calendar(
    df: DataFrame,
    calendar_dim: DataFrame,
    period_col: str,
    dimension_keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Combine `fill_calendar` and `sum_by_grain` in a single pass over `df`.

    Each calendar period gets a placeholder zero row, and each input row emits a tombstone that
    suppresses its period's placeholder. Map-side aggregation reduces the tombstones to at most one
    extra shuffled row per period and task.

    An aggregation task holds all of its groups in memory, and most groups have a single row. The
    input is therefore rebalanced first to even out partition sizes left by file scans or joins.
    """
    placeholder_role, tombstone_role, data_role = range(3)
    periods_df = calendar_dim.selectExpr(f"key AS {period_col}")
    data_and_tombstones_df = (
        df.join(F.broadcast(periods_df), period_col, "left_semi")
        .hint("rebalance", period_col, *dimension_keys)
        .selectExpr("*", f"explode(array({data_role}, {tombstone_role})) AS _role")
        .selectExpr(
            period_col,
            *(
                f"IF(_role = {data_role}, {name}, {UNKNOWN_KEY}) AS {name}"
                for name in dimension_keys
            ),
            *(f"IF(_role = {data_role}, {name}, NULL) AS {name}" for name in measures),
            "_role",
        )
    )
    placeholders_df = build_zero_rows(periods_df, dimension_keys, measures).withColumn(
        "_role", F.lit(placeholder_role)
    )
    return (
        data_and_tombstones_df.unionByName(placeholders_df)
        .groupBy(period_col, *dimension_keys)
        .agg(*sum_measures(*measures), F.max("_role").alias("_role"))
        .filter(f"_role <> {tombstone_role}")
        .drop("_role")
    )


def roll_up(
    snapshot_df: DataFrame,
    period_col: str,
    parent_period_col: str,
    dimension_keys: Sequence[str],
    measures: Sequence[str],
    clustered: bool = False,
) -> DataFrame:
    """Roll up a snapshot from days to months, or from months to years."""
    with_parent_df = snapshot_df.withColumn(
        parent_period_col, parent_period_key(period_col)
    )
    return sum_by_grain(
        with_parent_df, [parent_period_col, *dimension_keys], measures, clustered
    )


def add_empty_periods(
    sums_df: DataFrame, series_col: str, period_col: str, periods: Column
) -> DataFrame:
    """Add a row of nulls for each series and each element of the `periods` array.

    `sums_df` must have one row per series and period. Re-aggregating the result by both columns
    yields series without gaps.
    """
    is_first = (
        F.row_number().over(Window.partitionBy(series_col).orderBy(period_col)) == 1
    )
    expanded_periods = F.concat(
        F.array(period_col), F.when(F.col("_first"), periods).otherwise(F.array())
    )
    value_cols = [
        name for name in sums_df.columns if name not in (series_col, period_col)
    ]
    return (
        sums_df.withColumn("_first", is_first)
        .select(
            series_col,
            F.posexplode(expanded_periods).alias("_added", period_col),
            *value_cols,
        )
        .selectExpr(
            series_col,
            period_col,
            *(f"IF(_added = 0, {name}, NULL) AS {name}" for name in value_cols),
        )
    )
