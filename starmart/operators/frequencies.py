"""Hot key detection without a full aggregation over all keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.functions.measures import count_rows


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values that occur in at least `min_share` of the rows, for each given bigint column.

    Returns `column_name`, `key_value`, `row_count` and `total_rows`. The first pass finds at most
    1 / `min_share` candidates per column using a frequent-items sketch with no false negatives.
    The second pass counts only those candidates, so neither pass shuffles the other values.
    """

    def build_candidate_expr(name: str, values: list[int | None]) -> str:
        in_list = (
            ", ".join(str(value) for value in values if value is not None) or "NULL"
        )
        return f"IF({name} IN ({in_list}), {name}, NULL) AS {name}"

    candidates = df.freqItems(list(columns), min_share).first()
    masked_df = df.selectExpr(*map(build_candidate_expr, columns, candidates))
    return (
        masked_df.unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(count_rows().alias("row_count"))
        .selectExpr("*", "sum(row_count) OVER (PARTITION BY column_name) AS total_rows")
        .filter(f"key_value IS NOT NULL AND row_count >= total_rows * {min_share}")
    )
