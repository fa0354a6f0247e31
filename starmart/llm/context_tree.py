"""Context-tree weighting over byte n-gram counts (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each decision has one node per context depth, with a
Krichevsky-Trofimov (KT) estimate of the bit. A node's weighted probability is the mean of its KT
estimate and the product of its children's weighted probabilities, which mixes all context trees at
once. These probabilities depend only on counts, so a distributed aggregation can build the tree.

An n-gram is a big-endian integer: the context, oldest byte first, followed by the byte to encode.
The subtrees rooted at two bytes of context are processed independently. The two levels above them
have at most 257 * 255 nodes, and their weights are computed once from the subtree roots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import rebatch_by_key

SPLIT_DEPTH = 2
MAX_DEPTH = 4
LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, 2**13))]
)


class TreeNodes(NamedTuple):
    """The nodes at one depth. A key packs the context, a sentinel 1 bit and the byte's prefix."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray


class TreeLevel(NamedTuple):
    """Nodes sorted by key, with the posterior weight of each node's KT estimate."""

    nodes: TreeNodes
    own_weight: np.ndarray

    def mix(
        self,
        indices: np.ndarray,
        bits: np.ndarray,
        child_probability: np.ndarray | float,
    ) -> np.ndarray:
        """Mix the KT estimate of `bits` at the given nodes with their children's probability."""
        zeros = self.nodes.zeros[indices]
        ones = self.nodes.ones[indices]
        weight = self.own_weight[indices]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return weight * estimate + (1 - weight) * child_probability


def compute_code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in `bits` of each `gram`'s last byte from the training counts.

    Input n-grams must be distinct, with a `count` of 0 for those not seen in training. A subtree
    holds at most 256 ** (depth - 1) n-grams, regardless of corpus size.
    """
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SPLIT_DEPTH} to {MAX_DEPTH}")
    subtrees = ngram_counts.withColumn("subtree", F.expr("shiftright(gram, 8) & 65535"))
    sorted_subtrees = subtrees.repartition("subtree").sortWithinPartitions("subtree")

    def iter_subtree_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "subtree"):
            for bit_index in range(8):
                levels, _ = _compute_level_weights(
                    _build_leaf_nodes(batch, bit_index)[0], depth, SPLIT_DEPTH, depth
                )
                yield pa.record_batch(levels[-1].nodes._asdict())

    root_totals = (
        sorted_subtrees.mapInArrow(
            iter_subtree_roots,
            "keys bigint, zeros double, ones double, log_weighted double",
        )
        .groupBy(F.col("keys").bitwiseAND(256**SPLIT_DEPTH - 1))
        .sum("zeros", "ones", "log_weighted")
    )
    child_nodes = TreeNodes(
        *(column.to_numpy() for column in root_totals.toArrow().columns)
    )
    top_levels = ngram_counts.sparkSession.sparkContext.broadcast(
        _compute_level_weights(child_nodes, SPLIT_DEPTH - 1, 0, depth)[0]
    )

    def iter_code_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "subtree"):
            bits = sum(
                -np.log2(
                    _predict_bit_probabilities(
                        batch, bit_index, depth, top_levels.value
                    )
                )
                for bit_index in range(8)
            )
            yield pa.record_batch({"gram": batch["gram"], "bits": bits})

    return sorted_subtrees.mapInArrow(iter_code_lengths, "gram bigint, bits double")


def _build_leaf_nodes(
    batch: pa.RecordBatch, bit_index: int
) -> tuple[TreeNodes, np.ndarray]:
    """Return each n-gram's leaf counts for one bit of its last byte, and that bit's value."""
    ngrams = batch["gram"].to_numpy()
    counts = batch["count"].to_numpy()
    keys = ngrams & ~255 | (ngrams & 255 | 256) >> (8 - bit_index)
    bits = ngrams >> (7 - bit_index) & 1
    return (
        TreeNodes(keys, counts * (1 - bits), counts * bits, np.zeros(len(ngrams))),
        bits,
    )


def _compute_level_weights(
    children: TreeNodes, max_depth: int, min_depth: int, leaf_depth: int
) -> tuple[list[TreeLevel], list[np.ndarray]]:
    """Compute node weights bottom-up. Return the levels and their child-to-parent indices."""
    levels, parents_by_level = [], []
    for depth in range(max_depth, min_depth - 1, -1):
        keys, parent_indices = np.unique(
            children.keys & (256 ** (depth + 1) - 1), return_inverse=True
        )
        zeros, ones, log_split = (
            np.bincount(parent_indices, values, len(keys)) for values in children[1:]
        )
        log_kt = log_kt_probability(zeros, ones)
        if depth == leaf_depth:
            log_weighted = log_kt
            own_weight = np.ones(len(keys))
        else:
            log_sum = np.logaddexp(log_kt, log_split)
            log_weighted = log_sum - math.log(2)
            own_weight = np.exp(log_kt - log_sum)
        children = TreeNodes(keys, zeros, ones, log_weighted)
        levels.append(TreeLevel(children, own_weight))
        parents_by_level.append(parent_indices)
    return levels, parents_by_level


def _predict_bit_probabilities(
    batch: pa.RecordBatch, bit_index: int, depth: int, top_levels: list[TreeLevel]
) -> np.ndarray:
    """Return the probability of one bit of each n-gram's last byte, mixed from leaf to root."""
    leaves, bits = _build_leaf_nodes(batch, bit_index)
    probability, indices = 0.0, np.arange(len(batch))
    for level, parent_indices in zip(
        *_compute_level_weights(leaves, depth, SPLIT_DEPTH, depth), strict=True
    ):
        indices = parent_indices[indices]
        probability = level.mix(indices, bits, probability)
    for level, context_depth in zip(
        top_levels, range(SPLIT_DEPTH - 1, -1, -1), strict=True
    ):
        indices = np.searchsorted(
            level.nodes.keys, leaves.keys & (256 ** (context_depth + 1) - 1)
        )
        probability = level.mix(indices, bits, probability)
    return probability


def log_kt_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    exceeds_lookup = 2 * values >= len(LOG_GAMMA_OF_HALVES)
    result = LOG_GAMMA_OF_HALVES.take((2 * values).astype(np.int64), mode="clip")
    result[exceeds_lookup] = list(map(math.lgamma, values[exceeds_lookup].tolist()))
    return result
