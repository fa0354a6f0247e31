"""Data quality checks for declared constraints. Violations are reported, never discarded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import count_rows, sum_measures
from starmart.operators.changes import get_max_row_per_key
from starmart.operators.frames import join_null_safe, union_all
from starmart.session import materialize, materialize_as_parquet


def count_nulls(df: DataFrame) -> DataFrame:
    """Return `column_name`, `row_count` and `null_count` for every column in a single pass."""
    null_count_exprs = ", ".join(
        f"'{name}', count_if(`{name}` IS NULL)" for name in df.columns
    )
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"map({null_count_exprs}) AS nulls"
    )
    return counts_df.selectExpr(
        "explode(nulls) AS (column_name, null_count)", "row_count"
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `row_count` and number of `distinct_rows`.

    If there are no duplicates, the table is scanned once and only the key columns are read.
    """
    duplicate_keys_df = materialize_as_parquet(_select_duplicate_keys(df, key_cols))
    return (
        _select_duplicate_key_rows(
            df.limit(0) if duplicate_keys_df.isEmpty() else df, duplicate_keys_df
        )
        .groupBy(*key_cols)
        .agg(F.sum("copies").alias("row_count"), count_rows().alias("distinct_rows"))
    )


def summarize_foreign_keys(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    group_cols: Sequence[str] = (),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows by foreign key value and flag whether each value exists in its dimension.

    Returns `row_count`, measure sums and `is_member` per `column_name`, non-null `key` and
    `group_cols`. `dimensions` maps foreign key columns to the dimensions they reference. All
    columns are aggregated in one pass, so only their distinct values are joined to the dimensions.
    """
    key_counts_df = (
        df.unpivot([*group_cols, *measures], list(dimensions), "column_name", "key")
        .filter("key IS NOT NULL")
        .groupBy("column_name", "key", *group_cols)
        .agg(count_rows().alias("row_count"), *sum_measures(*measures))
    )
    dimension_keys_df = union_all(
        dimension_df.selectExpr(
            f"'{column}' AS column_name", "key", "true AS is_member"
        )
        for column, dimension_df in dimensions.items()
    )
    return key_counts_df.join(
        dimension_keys_df.distinct(), ["column_name", "key"], "left"
    ).fillna(False, "is_member")


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the maximum row per key by `order_cols` and, separately, the superseded rows.

    `order_cols` must list all non-key columns. Identical superseded rows are collapsed into one,
    with their count in `copies`. Only rows with duplicate keys are sorted.
    """
    duplicate_keys_df = materialize_as_parquet(_select_duplicate_keys(df, key_cols))
    duplicates_df = materialize(_select_duplicate_key_rows(df, duplicate_keys_df))
    max_rows_df = get_max_row_per_key(
        duplicates_df.drop("copies"), key_cols, order_cols
    )
    deduplicated_df = join_null_safe(
        df, duplicate_keys_df, key_cols, "left_anti"
    ).unionByName(max_rows_df)
    superseded_df = (
        duplicates_df.unionByName(max_rows_df.withColumn("copies", F.lit(-1)))
        .groupBy(df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    return deduplicated_df, superseded_df


def _select_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_cols).count().filter("count > 1").drop("count")


def _select_duplicate_key_rows(
    df: DataFrame, duplicate_keys_df: DataFrame
) -> DataFrame:
    duplicates_df = join_null_safe(
        df, duplicate_keys_df, duplicate_keys_df.columns, "left_semi"
    )
    return duplicates_df.groupBy(df.columns).agg(count_rows().alias("copies"))
