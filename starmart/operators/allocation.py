"""Allocate an amount across rows by weight, preserving the total to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import MONEY_TYPE
from starmart.operators.frames import prepare_for_skew_join
from starmart.operators.ordered import add_window_columns, assign_range_slices
from starmart.session import materialize_as_parquet


def allocate(
    df: DataFrame, group: str, member: str, amount: str, weight: str, share: str
) -> DataFrame:
    """Add each row's `share` of its group's `amount` using the largest remainder method.

    `group` and `member` uniquely identify a row, and every row must carry its group's amount. Null
    and negative weights are treated as 0, and a group with zero total weight is split evenly. Shares
    are rounded towards zero, and leftover cents go to the rows with the largest remainders, with
    ties broken by lowest `member`. All arithmetic is exact, and a group may span multiple tasks.
    """
    weighted_df = materialize_as_parquet(
        df.selectExpr(
            "*", f"CAST(greatest({weight}, 0) * 100 AS decimal(18,0)) AS _weight"
        )
    )
    group_totals = weighted_df.groupBy(group).agg(
        F.sum("_weight").alias("_sum"), F.count("*").alias("_rows")
    )
    numerator_expr = "CAST(_cents AS decimal(18,0)) * IF(_sum = 0, 1, _weight)"
    rounded_df = (
        weighted_df.join(prepare_for_skew_join(group_totals), group)
        .selectExpr(
            "*",
            f"bigint(abs({amount}) * 100) AS _cents",
            "IF(_sum = 0, _rows, _sum) AS _divisor",
        )
        .selectExpr(
            *df.columns,
            "_cents",
            f"{numerator_expr} DIV _divisor AS _whole",
            f"-({numerator_expr} % _divisor) AS _gain",
        )
    )
    order_cols = ["_gain", member]
    sliced_df = assign_range_slices(rounded_df, [group, *order_cols])
    leftover_cents = sliced_df.groupBy(group).agg(
        (F.max("_cents") - F.sum("_whole")).alias("_spare")
    )
    ranked_df = add_window_columns(
        sliced_df, [group], order_cols, running={"_rank": "1"}
    ).join(prepare_for_skew_join(leftover_cents), group)
    cents_expr = f"IF({amount} < 0, -1, 1) * (_whole + int(_rank <= _spare))"
    return ranked_df.selectExpr(
        *df.columns, f"CAST({cents_expr} * 0.01 AS {MONEY_TYPE}) AS {share}"
    )
