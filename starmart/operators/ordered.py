"""Running totals, lag and lead for groups too large for one task.

A window function processes an entire group in one task. Here rows are instead range-partitioned
into slices of roughly equal size. Windows are evaluated within each slice, and a few summary rows
per slice carry values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

SLICE_COLUMN = "_slice"


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based `position`.

    Spark applies the limit within each task before the shuffle, so large groups are safe.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def assign_range_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by `order_cols` and add the partition ID as `SLICE_COLUMN`.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def add_window_columns(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    running: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns partitioned by non-null `key_cols` and ordered by `order_cols`.

    The key and order columns together must uniquely identify a row. `running` (cumulative sum of
    a non-null value), `previous` (lag) and `following` (lead) map output columns to expressions.
    For large groups, first call `assign_range_slices` on the key columns followed by the order
    columns; its result may be filtered. Unsliced input uses ordinary window functions.
    """
    is_sliced = SLICE_COLUMN in df.columns
    partition_cols = [SLICE_COLUMN, *key_cols] if is_sliced else list(key_cols)
    local_window = (
        f"{_partition_by_clause(partition_cols)} ORDER BY {', '.join(order_cols)}"
    )
    cross_slice_window = f"{_partition_by_clause(key_cols)} ORDER BY {SLICE_COLUMN}"

    # Each output column needs four expressions: its value within a slice, a per-slice summary,
    # the carry-over from other slices, and the local value combined with that carry-over.
    local_exprs = {}
    summary_exprs = {}
    carry_exprs = {}
    combined_exprs = {}
    for name, expr in (running or {}).items():
        local_exprs[name] = (
            f"sum({expr}) OVER ({local_window} ROWS UNBOUNDED PRECEDING)"
        )
        summary_exprs[name] = f"sum({expr})"
        carry_exprs[name] = (
            f"sum(_{name}) OVER ({cross_slice_window} ROWS UNBOUNDED PRECEDING) - _{name}"
        )
        combined_exprs[name] = f"{local_exprs[name]} + coalesce(_{name}, 0)"
    for offset_exprs, offset_fn, boundary_fn in (
        (previous, "lag", "max_by"),
        (following, "lead", "min_by"),
    ):
        for name, expr in (offset_exprs or {}).items():
            local_exprs[name] = f"{offset_fn}({expr}) OVER ({local_window})"
            summary_exprs[name] = (
                f"{boundary_fn}({expr}, struct({', '.join(order_cols)}))"
            )
            carry_exprs[name] = f"{offset_fn}(_{name}) OVER ({cross_slice_window})"
            combined_exprs[name] = (
                f"IF({offset_fn}(true) OVER ({local_window}), {local_exprs[name]}, _{name})"
            )

    input_cols = [f"`{name}`" for name in df.columns]
    if not is_sliced:
        return df.selectExpr(*input_cols, *_alias_expressions(local_exprs))
    # Only a slice's first and last groups can span other slices, which bounds the broadcast size.
    carry_df = (
        df.groupBy(*partition_cols)
        .agg(*map(F.expr, _alias_expressions(summary_exprs, "_")))
        .selectExpr(
            *partition_cols,
            *_alias_expressions(carry_exprs, "_"),
            f"count(*) OVER ({_partition_by_clause(key_cols)}) AS _n",
        )
        .filter("_n > 1")
    )
    return df.join(F.broadcast(carry_df), partition_cols, "left").selectExpr(
        *input_cols, *_alias_expressions(combined_exprs)
    )


def _partition_by_clause(columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(columns)}" if columns else ""


def _alias_expressions(expressions: Mapping[str, str], prefix: str = "") -> list[str]:
    return [
        f"{expression} AS {prefix}{name}" for name, expression in expressions.items()
    ]


def add_quantile_scores(
    df: DataFrame, metrics: Mapping[str, str], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to `levels` for each metric expression (higher is better).

    The score is 1 + floor(`levels` * fraction of rows with a strictly lower value). Ranks are
    exact and are used only to find the minimum value for each level.
    """
    df = materialize(df)
    map_entries = ", ".join(
        f"'{score_col}', {metric}" for score_col, metric in metrics.items()
    )
    grouped = df.selectExpr(f"explode(map({map_entries})) AS (score, merit)").groupBy(
        "score", "merit"
    )
    sliced_df = assign_range_slices(grouped.count(), ["score", "merit"])
    level_expr = f"(through - count) * {levels} div {max(df.count(), 1)} + 1"
    thresholds = (
        add_window_columns(
            sliced_df, ["score"], ["merit"], running={"through": "count"}
        )
        .groupBy("score", F.expr(level_expr).alias("level"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )
    scores = {score_col: F.lit(1) for score_col in metrics}
    for score_col, level, min_value in sorted(thresholds):
        scores[score_col] = F.when(
            F.expr(metrics[score_col]) >= min_value, level
        ).otherwise(scores[score_col])
    return df.withColumns(scores)
