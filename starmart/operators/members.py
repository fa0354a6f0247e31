"""Transformations for building dimension members from source rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY


def flatten_hierarchy(
    df: DataFrame, levels: Sequence[tuple[DataFrame, str]], how: str = "inner"
) -> DataFrame:
    """Denormalize a hierarchy by joining (lookup table, join condition) levels, finest first.

    Rows with no match at some level are dropped with `how="inner"` and get nulls with `"left"`.
    """
    for lookup_df, condition in levels:
        df = df.join(lookup_df, F.expr(condition), how)
    return df


def add_unknown_member(dimension_df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Add the unknown member referenced by facts with a missing key. Unlabelled columns are null."""
    values = {"key": UNKNOWN_KEY, **labels}
    unknown_df = dimension_df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
    return dimension_df.unionByName(unknown_df, allowMissingColumns=True)
