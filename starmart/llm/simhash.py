"""Near-duplicate detection with SimHash fingerprints and bit-sliced Hamming distance checks.

Fingerprints within the Hamming radius match on at least one combination of bit blocks (Manku, Jain
and Das Sarma, 2007), so only distinct fingerprints that share such a blocking key are compared, 64
at a time. Oversized buckets are split into tiles, and each tile pair is processed by one task.
Tasks emit spanning trees instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.arrays import (
    iter_bounded_slices,
    expand_ranges,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
    rebatch_by_key,
)
from starmart.llm.corpus import DOC_KEY, Corpus, checkpoint_step
from starmart.operators.components import connected_components, build_star_edges
from starmart.operators.frames import prepare_for_skew_join
from starmart.operators.ordered import top_per_group

FINGERPRINT_BITS = 64
SEED = 42
ALL_LANES_MASK = np.uint64(2**FINGERPRINT_BITS - 1)
PLANES_BETWEEN_CHECKS = 8
COMPARISON_BATCH_SIZE = 2**14


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    key_blocks: int = 2,
    tile_size: int = 2048,
) -> DataFrame:
    """Add each document's hexadecimal `fingerprint` and its `component_id`.

    Documents are connected if their fingerprints differ in at most `radius` bits. A component's ID
    is its minimum `doc_id` (null if it has none). Null, empty and blank texts have fingerprint
    zero and are matched like any other text. Duplicate rows all get the same result. `key_blocks`
    and `tile_size` only affect performance: every match is found regardless of their values.
    """
    corpus = Corpus(docs)
    members = _assign_components(corpus, shingle_words, radius, key_blocks, tile_size)
    return corpus.restore(
        corpus.rows.join(members, DOC_KEY),
        fingerprint=F.format_string("%016x", "fingerprint"),
        component_id=F.col("leader.doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    key_blocks: int = 2,
    tile_size: int = 2048,
) -> DataFrame:
    """Deduplicate to one row per `simhash_components` component, keeping the earliest document."""
    corpus = Corpus(docs)
    members = _assign_components(corpus, shingle_words, radius, key_blocks, tile_size)
    leaders = members.filter("id = leader.id AND tie = leader.tie").select(*DOC_KEY)
    tiebreakers = [
        F.col(name).cast("string") for name in corpus.rows.columns if name != "text"
    ]
    deduplicated = top_per_group(
        corpus.rows, DOC_KEY, [*tiebreakers, F.isnull("text")], 1
    )
    return corpus.restore(deduplicated.join(leaders, DOC_KEY, "left_semi"))


def _assign_components(
    corpus: Corpus, shingle_words: int, radius: int, key_blocks: int, tile_size: int
) -> DataFrame:
    """Return one row per document with its key, `fingerprint` and component `leader`."""
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    fingerprint = map_texts(corpus.text, fingerprint_fn, "bigint").alias("fingerprint")
    fingerprinted = checkpoint_step(
        corpus.rows.select(*DOC_KEY, "doc_id", fingerprint)
        .groupBy(*DOC_KEY, "fingerprint")
        .agg(F.min("doc_id").cast("bigint").alias("doc_id"))
    )
    edges = build_fingerprint_edges(
        fingerprinted.select("fingerprint"), radius, key_blocks, tile_size
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = checkpoint_step(
        fingerprinted.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    leaders = with_roots.groupBy("root").agg(
        F.min(F.struct(*DOC_KEY, "doc_id")).alias("leader")
    )
    return with_roots.join(prepare_for_skew_join(leaders), "root").select(
        *DOC_KEY, "fingerprint", "leader"
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes."""
    majority = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        majority[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def build_fingerprint_edges(
    df: DataFrame, radius: int, key_blocks: int, tile_size: int
) -> DataFrame:
    """Build edges with the same connected components as all `fingerprint` pairs within `radius`."""
    bucket_keys = [
        F.xxhash64(
            F.lit(mask_index),
            F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint")),
        )
        for mask_index, mask in enumerate(_build_key_masks(radius, key_blocks))
    ]
    bucketed = df.distinct().select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    candidate_buckets = (
        bucketed.groupBy("bucket")
        .count()
        .filter("count > 1")
        .select("bucket", F.ceil(F.col("count") / tile_size).alias("tiles"))
    )
    tiled = (
        bucketed.join(prepare_for_skew_join(candidate_buckets), "bucket")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), tiles) AS own",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS meeting",
            "fingerprint",
        )
    )
    return (
        tiled.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(
            partial(_compare_within_buckets, radius=radius), "node bigint, root bigint"
        )
    )


def _build_key_masks(radius: int, key_blocks: int) -> list[int]:
    """Build signed bitmasks such that, for any `radius` bits, some mask excludes all of them."""
    num_blocks = radius + key_blocks
    bounds = [FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)]
    masks = map(
        sum,
        combinations([2**high - 2**low for low, high in pairwise(bounds)], key_blocks),
    )
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def _compare_within_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each fingerprint blockwise with the preceding ones in its tile pair (`meeting`)."""
    for batch in rebatch_by_key(batches, "meeting"):
        values = batch["fingerprint"].to_numpy()
        planes = to_bit_planes(values)
        run_starts = find_run_starts(batch["meeting"].to_numpy())
        group_start = np.repeat(run_starts, np.diff(run_starts, append=len(values)))
        rows = np.flatnonzero(np.arange(len(values)) > group_start)
        block_counts = (
            (rows - 1) // FINGERPRINT_BITS - group_start[rows] // FINGERPRINT_BITS + 1
        )
        edges = np.empty((2, 0), np.int64)
        for chunk in iter_bounded_slices(
            lengths_to_offsets(block_counts), COMPARISON_BATCH_SIZE
        ):
            probes = np.repeat(rows[chunk], block_counts[chunk])
            blocks = expand_ranges(
                group_start[rows[chunk]] // FINGERPRINT_BITS, block_counts[chunk]
            )
            matches, lanes = find_lanes_within_radius(
                planes, values[probes], blocks, radius
            )
            probe = probes[matches]
            neighbor = blocks[matches] * FINGERPRINT_BITS + lanes
            pairs = np.stack([probe, neighbor])[
                :, (group_start[probe] <= neighbor) & (neighbor < probe)
            ]
            edges = build_star_edges(np.hstack([edges, pairs]))
        yield pa.record_batch(list(values[edges]), names=["node", "root"])


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane j of `[bit, block]` is that bit of `values[64 * block + j]`."""
    padded = np.pad(values, (0, -len(values) % FINGERPRINT_BITS)).astype("<i8")
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def find_lanes_within_radius(
    planes: np.ndarray, probes: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare `probes[i]` with every lane of `blocks[i]`; return the (i, lane) within `radius`.

    Each lane has a bit-sliced counter, biased to overflow as soon as the Hamming distance exceeds
    the radius. A carry-save adder processes two planes at a time, and a block is pruned once all
    its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counter = [
        np.full(len(probes), ALL_LANES_MASK * (bias >> digit & 1))
        for digit in range(counter_bits)
    ]
    overflow = np.zeros(len(probes), np.uint64)
    active_indices = np.arange(len(probes))
    for plane in range(0, FINGERPRINT_BITS, 2):
        low_diff, high_diff = (
            planes[bit][blocks] ^ (-(probes >> bit & 1)).view(np.uint64)
            for bit in (plane, plane + 1)
        )
        partial_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        overflow |= carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            is_active = overflow != ALL_LANES_MASK
            active_indices, probes, blocks, overflow, *counter = (
                array[is_active]
                for array in (active_indices, probes, blocks, overflow, *counter)
            )
    within_radius = np.unpackbits(
        (~overflow).astype("<u8").view(np.uint8), bitorder="little"
    )
    matches, lanes = np.nonzero(within_radius.reshape(-1, FINGERPRINT_BITS))
    return active_indices[matches], lanes
