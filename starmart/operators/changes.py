"""Apply change data capture (CDC) feeds and compare two versions of a table.

Each feed row contains `op`, `changed_at`, `change_id` and the full after-image of the row. Changes
to a key are applied in order of `changed_at`, then `change_id`, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import prepare_for_skew_join

CHANGE_ORDER = ("changed_at", "change_id")
IS_PRESENT = "op <> 'D'"


def get_max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_cols` values for each key, with nulls sorting lowest.

    Partial aggregation reduces the data to one row per key per task before the shuffle.
    """
    value_cols_sql = ", ".join(
        f"`{name}`" for name in df.columns if name not in key_cols
    )
    max_row = F.expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(order_cols)})) AS _row"
    )
    return df.groupBy(*key_cols).agg(max_row).select(*key_cols, "_row.*")


def get_latest_changes(feed: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest change for each key."""
    return get_max_row_per_key(feed, key_cols, CHANGE_ORDER)


def apply_changes(df: DataFrame, feed: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert or delete each key in `feed` by its latest change, leaving other rows unchanged."""
    unchanged_df = df.join(
        prepare_for_skew_join(feed.select(*key_cols).distinct()),
        list(key_cols),
        "left_anti",
    )
    upserts_df = (
        get_latest_changes(feed, key_cols).filter(IS_PRESENT).select(df.columns)
    )
    return prepare_for_skew_join(unchanged_df.unionByName(upserts_df))


def split_by_arrival(df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split rows by `loaded_at` into `len(cutoffs) + 1` batches; each cutoff starts a new batch."""
    timestamps = [f"TIMESTAMP_NTZ'{cutoff}'" for cutoff in sorted(cutoffs)]
    lower_bounds = ["true", *(f"loaded_at >= {ts}" for ts in timestamps)]
    upper_bounds = [*(f"loaded_at < {ts}" for ts in timestamps), "true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def count_differences(
    before: DataFrame, after: DataFrame, is_small: bool = False
) -> DataFrame:
    """Return a one-row diff summary of two tables, compared as multisets with null-safe equality.

    Set `is_small` when the combined data can be read and compared in one task, avoiding a shuffle.
    """
    combined_df = before.selectExpr("*", "1 AS _before", "0 AS _after").unionByName(
        after.selectExpr("*", "0 AS _before", "1 AS _after")
    )
    if is_small:
        combined_df = combined_df.coalesce(1)
    row_counts = combined_df.groupBy(before.columns).agg(
        F.sum("_before").alias("_before"), F.sum("_after").alias("_after")
    )
    return row_counts.selectExpr(
        "coalesce(sum(_before), 0) AS rows_before",
        "coalesce(sum(_after), 0) AS rows_after",
        "coalesce(sum(greatest(_after - _before, 0)), 0) AS rows_added",
        "coalesce(sum(greatest(_before - _after, 0)), 0) AS rows_removed",
    )


def classify_member_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of a dimension, returning each key's new attributes and change type."""
    attribute_cols_sql = ", ".join(
        f"`{name}`" for name in after.columns if name != "key"
    )
    old_df = before.selectExpr("key", f"struct({attribute_cols_sql}) AS old")
    new_df = after.selectExpr("key", f"struct({attribute_cols_sql}) AS new")
    return old_df.join(new_df, "key", "full").selectExpr(
        "key",
        "new.*",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                WHEN old = new THEN 'unchanged' ELSE 'changed' END AS outcome""",
    )
