"""Shard documents with a k-d tree over their metadata, using only DataFrame operations.

Each node is split at the byte-weighted median of its widest dimension, so each shard holds similar
documents and all shards are about the same size. The medians are exact: all nodes of a level are
sorted together in range partitions, and only the partition totals are exchanged. Texts are left
out of tree construction and shuffled once at the end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import DOC_KEY, Corpus, checkpoint_step
from starmart.operators.frames import prepare_for_skew_join
from starmart.operators.ordered import add_window_columns, assign_range_slices

MAX_SHARDS = 2**22
SPLIT_UNIT_COLUMNS = ["tie", "part", "point"]


def text_dimensions() -> list[Column]:
    """Return the default dimensions: log byte size, log line count and bytes per character."""
    size = F.octet_length("text")
    return [
        F.log1p(size),
        F.log1p(size - F.octet_length(F.replace("text", F.lit("\n")))),
        F.try_divide(size, F.length("text")),
    ]


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 2**30,
    dimensions: Sequence[Column] | None = None,
    max_group_fraction: float = 0.01,
) -> DataFrame:
    """Add each row's `size`, `shard` and `slot`, its contiguous zero-based index in the shard.

    A row's size is the byte length of its text plus one. Nodes are split until the leaves reach
    `target_bytes`, or an equal share of the total if `shards` is given. `dimensions` are numeric
    expressions over `docs`; null and non-finite values are treated as 0. Identical texts with the
    same coordinates stay together unless they exceed `max_group_fraction` of a shard. Null texts
    are treated as empty, duplicate rows get adjacent slots, and small inputs may leave some shards
    empty.
    """
    axes = [
        F.when(F.abs(axis.cast("double")) < math.inf, axis.cast("double")).otherwise(
            0.0
        )
        for axis in dimensions or text_dimensions()
    ]
    corpus = Corpus(docs, point=F.array(*axes))
    df = corpus.rows.withColumn("size", F.octet_length(corpus.text).cast("bigint") + 1)
    doc_stats_df = checkpoint_step(
        df.groupBy(*DOC_KEY, "point").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
    )
    total_bytes, extents = doc_stats_df.agg(
        F.sum("bytes"), _dimension_ranges(len(axes))
    ).first()
    shards = math.ceil((total_bytes or 1) / target_bytes) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"cannot make {shards} shards; the range is 1 to {MAX_SHARDS}")

    group_sizes_df = doc_stats_df.groupBy("tie").agg(
        F.sum("bytes").alias("group_bytes")
    )
    is_oversized = (
        F.col("group_bytes") > max_group_fraction * (total_bytes or 0) / shards
    )
    doc_stats_df = checkpoint_step(
        doc_stats_df.join(prepare_for_skew_join(group_sizes_df), "tie").withColumn(
            "part", F.when(is_oversized, F.col("id")).otherwise(0)
        )
    )
    units_df = doc_stats_df.groupBy(*SPLIT_UNIT_COLUMNS).agg(
        F.sum("bytes").alias("bytes"),
        F.lit(0).alias("shard"),
        F.lit(shards).alias("leaves"),
    )
    for _ in range((shards - 1).bit_length()):
        units_df = _split_nodes(
            checkpoint_step(units_df), [extent or 1.0 for extent in extents]
        )

    assigned_df = doc_stats_df.join(
        prepare_for_skew_join(units_df.select(*SPLIT_UNIT_COLUMNS, "shard")),
        SPLIT_UNIT_COLUMNS,
    )
    key_cols = [*DOC_KEY, "point"]
    sliced_df = assign_range_slices(
        checkpoint_step(assigned_df.select("shard", *key_cols, "rows")),
        ["shard", *key_cols],
    )
    slots_df = add_window_columns(
        sliced_df, ["shard"], key_cols, running={"through": "rows"}
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy("doc_id")
    )
    return corpus.restore(
        df.join(slots_df, key_cols),
        size=F.col("size"),
        shard=F.col("shard"),
        slot=F.col("through") - duplicate_rank,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory: one file per shard, in slot order."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _dimension_ranges(dimensions: int) -> Column:
    axes = [F.col("point")[axis] for axis in range(dimensions)]
    return F.array(*(F.max(axis) - F.min(axis) for axis in axes))


def _split_nodes(units_df: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Split every node in two. A node is identified by its first `shard` and number of `leaves`.

    Dimension widths are normalized by the root's `scales`. With an odd number of leaves, the split
    moves from the median to the corresponding quantile. Each unit is assigned to the side that
    contains its midpoint.
    """
    widths = F.zip_with(
        _dimension_ranges(len(scales)),
        F.lit(list(scales)),
        lambda width, scale: width / scale,
    )
    nodes_df = units_df.groupBy("shard").agg(
        F.array_position(widths, F.array_max(widths)).cast("int").alias("axis"),
        F.sum("bytes").alias("node_bytes"),
    )
    projected_df = units_df.join(F.broadcast(nodes_df), "shard").withColumn(
        "at", F.expr("point[axis - 1]")
    )
    order_cols = ["at", *SPLIT_UNIT_COLUMNS]
    sliced_df = assign_range_slices(projected_df, ["shard", *order_cols])
    return (
        add_window_columns(
            sliced_df, ["shard"], order_cols, running={"through": "bytes"}
        )
        .withColumn("lower", F.expr("int(leaves DIV 2)"))
        .withColumn(
            "is_upper", F.expr("(through - bytes / 2) / node_bytes > lower / leaves")
        )
        .selectExpr(
            *SPLIT_UNIT_COLUMNS,
            "bytes",
            "IF(is_upper, shard + lower, shard) AS shard",
            "IF(is_upper, leaves - lower, lower) AS leaves",
        )
    )
