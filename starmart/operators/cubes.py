"""Cube aggregation with sums and an exact distinct count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import count_rows, sum_measures
from starmart.operators.frames import join_null_safe


def cube(
    df: DataFrame, attributes: Sequence[str], measures: Sequence[str], distinct: str
) -> DataFrame:
    """Compute `row_count`, `distinct_count` and sums for every grouping set of `attributes`.

    `rolled_up` is a bitmask of the omitted attributes, with the first as the most significant bit.
    Attributes should have low cardinality. Input rows are not replicated per grouping set: sums
    roll up from the finest-grained cells, and values of the `distinct` column that occur in the
    same set of cells are counted together.
    """
    cells_df = df.groupBy(*attributes).agg(
        count_rows().alias("row_count"), *sum_measures(*measures)
    )
    sums_df = cells_df.cube(*attributes).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("row_count").alias("row_count"),
        *sum_measures(*measures),
    )
    cell_sets_df = (
        df.groupBy(distinct)
        .agg(F.sort_array(F.collect_set(F.struct(*attributes))).alias("cells"))
        .groupBy("cells")
        .agg(F.count(distinct).alias("alike"))
    )
    rollup_exprs = ", ".join(
        f"IF(bit_get(rolled_up, {len(attributes) - position}) = 0, cell.{name}, NULL) AS {name}"
        for position, name in enumerate(attributes, 1)
    )
    distinct_counts_df = (
        cell_sets_df.selectExpr(
            "*", f"explode(sequence(0, {2 ** len(attributes) - 1})) AS rolled_up"
        )
        .selectExpr(
            "*",
            f"inline(array_distinct(transform(cells, cell -> struct({rollup_exprs}))))",
        )
        .groupBy("rolled_up", *attributes)
        .agg(F.sum("alike").alias("distinct_count"))
    )
    return join_null_safe(sums_df, distinct_counts_df, ["rolled_up", *attributes])
