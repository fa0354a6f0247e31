"""DataFrame union and join utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_COUNT_UPPER_BOUND = 2**24
BLOOM_FILTER_WORDS = 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Enable skew join optimization for a DataFrame already aggregated by the join key.

    Spark splits a skewed partition only if both join sides come directly from a shuffle, and an
    aggregate on the join key needs no further shuffle. Coalescing to more partitions than exist
    moves no data, but discards the known output partitioning.
    """
    return df.coalesce(PARTITION_COUNT_UPPER_BOUND)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches for `keys_df` and non-matches.

    Only the possible matches need an exact join. The keys are broadcast as a Bloom filter of at
    most `num_words` 64-bit words regardless of key count; more keys only raise the false positive
    rate.
    """
    cast_exprs = (
        f"try_cast(`{name}` AS {dict(df.dtypes)[name]})" for name in keys_df.columns
    )
    hash_expr = f"xxhash64({', '.join(cast_exprs)})"
    word_index = F.expr(f"pmod({hash_expr}, {num_words})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46)
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    may_match = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0)) = 0")
    return tuple(
        joined_df.filter(condition).drop(*bloom_df.columns)
        for condition in (may_match, ~may_match)
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join on all columns of `keys_df`, shuffling only rows that pass a Bloom filter."""
    candidates_df, _ = split_by_bloom_filter(df, keys_df)
    return candidates_df.join(keys_df, keys_df.columns, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join on all columns of `keys_df`, shuffling only rows that pass a Bloom filter."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    return unmatched_df.unionByName(
        candidates_df.join(keys_df, keys_df.columns, "left_anti")
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared columns with null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases), F.expr(condition), how
    )
    return joined_df.drop(*right_aliases.values())
