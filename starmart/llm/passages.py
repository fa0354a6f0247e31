"""Deduplicate passages across a corpus using suffix arrays, keeping the first occurrence.

A suffix array over the whole corpus does not fit in one task, so work is partitioned by content:

1. Each window of `min_bytes` has an anchor (minimizer), its substring with the smallest hash.
   Equal windows have equal anchors. Adjacent windows that share an anchor form a segment.
2. Only segments whose anchor occurs more than once can contain a duplicate. These candidates are
   extracted from the texts and deduplicated, keeping the earliest.
3. Oversized groups of segments are split recursively on longer substrings shared by their windows.
4. Suffix arrays over blocks of whole groups match equal windows and find their first occurrence.

Hashes only determine which segments are compared; equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    iter_bounded_slices,
    expand_ranges,
    flatten_to_bytes,
    mix,
    lengths_to_offsets,
    find_run_starts,
    sliding_value_view,
    iter_text_blocks,
    rebatch_by_key,
)
from starmart.llm.corpus import DOC_KEY, Corpus, checkpoint_step
from starmart.llm.suffix_array import build_suffix_array
from starmart.operators.frames import union_all

MAX_SLOTS = 64
FAN_OUT = 4
NARROW_CELL_SLOTS = 8
HASHED_BYTES = 8
ANCHOR_BLOCK_BYTES = 2**16
BLOCKS_PER_SUMMARY = 256
SUFFIX_ARRAY_BYTES = 2**15
RUNS_SCHEMA = "id bigint, tie bigint, start int, windows int"
SEGMENT_TYPE = pa.struct(
    {
        "id": pa.int64(),
        "tie": pa.int64(),
        "start": pa.int32(),
        "slot": pa.int32(),
        "text": pa.binary(),
    }
)
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def find_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, group_limit: int = 512
) -> DataFrame:
    """Add `removed_spans` (half-open byte ranges) and `kept_bytes` columns for each text.

    A byte is removed if it is part of a substring of `min_bytes` that also occurs earlier, either
    in an earlier document or in the same one. Substrings are matched against the original input
    and never cross document boundaries. Null, empty and shorter texts have no spans, and duplicate
    rows get the same spans. Groups with more than `group_limit` segments are split, which does not
    affect the result.
    """
    corpus = Corpus(docs)
    spans_df = _add_repeated_spans(corpus, min_bytes, group_limit)
    kept_bytes = _remove_spans(corpus.text, bytes)
    return corpus.restore(spans_df, removed_spans=F.col("spans"), kept_bytes=kept_bytes)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, group_limit: int = 512
) -> DataFrame:
    """Remove the spans found by `find_repeated_passages` from each `text`.

    Characters split by a span boundary are removed entirely. Documents reduced to whitespace are
    dropped, while documents without spans are unchanged, even if their text is null or empty.
    The `n_chars` column, if present, is updated to match the edited text.
    """
    corpus = Corpus(docs)
    cleaned_text = _remove_spans(corpus.text, _drop_partial_characters).cast("string")
    has_spans = F.size("spans") > 0
    cleaned_df = (
        _add_repeated_spans(corpus, min_bytes, group_limit)
        .withColumn("text", F.when(has_spans, cleaned_text).otherwise(F.col("text")))
        .filter(~has_spans | F.col("text").rlike(r"\S"))
    )
    return corpus.restore_edited(cleaned_df, has_spans)


def _drop_partial_characters(stretch: bytes) -> bytes:
    return stretch.decode(errors="ignore").encode()


def _remove_spans(text: Column, trim: Callable[[bytes], bytes]) -> Column:
    """Concatenate the parts of a text outside its `spans`, applying `trim` to each part."""

    def remove_from_text(text: pa.BinaryScalar, spans: pa.ListScalar) -> bytes:
        data, (starts, ends) = text.as_py(), (
            field.to_pylist() for field in spans.values.flatten()
        )
        kept_ranges = zip([0, *ends], [*starts, len(data)], strict=True)
        return b"".join(trim(data[start:end]) for start, end in kept_ranges)

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts, spans), pa.binary(), size=len(texts)
        )

    return F.arrow_udf(remove_spans, "binary").asNondeterministic()(
        text.cast("binary"), "spans"
    )


def _add_repeated_spans(corpus: Corpus, min_bytes: int, group_limit: int) -> DataFrame:
    """Return the corpus rows with a `spans` column of duplicate byte ranges."""
    if min_bytes < HASHED_BYTES or group_limit < 1:
        raise ValueError(
            f"min_bytes must be at least {HASHED_BYTES} and group_limit positive"
        )
    slots = MAX_SLOTS
    while min_bytes - slots + 1 < max(min_bytes // 3, HASHED_BYTES):
        slots //= FAN_OUT
    candidates_df = checkpoint_step(_find_candidate_runs(corpus, min_bytes, slots))
    segments_df = corpus.texts.join(candidates_df, DOC_KEY).mapInArrow(
        partial(_extract_segments, min_bytes=min_bytes),
        "id bigint, tie bigint, start int, slot int, text binary",
    )
    first_occurrences_df = checkpoint_step(
        union_all(_partition_segments(segments_df, min_bytes, slots, group_limit))
        .repartition("group")
        .sortWithinPartitions("group", *DOC_KEY, "start")
        .mapInArrow(
            partial(_find_first_occurrence_runs, min_bytes=min_bytes, slots=slots),
            RUNS_SCHEMA,
        )
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.struct("start", "windows")).alias("firsts"))
    )
    spans_df = candidates_df.join(first_occurrences_df, DOC_KEY, "left").mapInArrow(
        partial(_merge_repeated_spans, min_bytes=min_bytes),
        "id bigint, tie bigint, spans array<struct<start: int, end: int>>",
    )
    return corpus.rows.join(spans_df, DOC_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _find_candidate_runs(corpus: Corpus, min_bytes: int, slots: int) -> DataFrame:
    """Return each document's `runs` of windows whose anchor occurs more than once in the corpus."""
    anchors_df = corpus.texts.mapInArrow(
        partial(_summarize_anchors, min_bytes=min_bytes, slots=slots),
        "anchor bigint, id bigint, tie bigint, run bigint",
    )
    is_shared = F.count("*").over(Window.partitionBy("anchor")) > 1
    return (
        anchors_df.withColumn("is_suspect", is_shared | (F.col("run") < 0))
        .filter("is_suspect")
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(F.abs("run")).alias("runs"))
    )


def _pack_runs(start: np.ndarray, slot: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Bit-pack each run into one positive integer to reduce row size in the largest shuffle."""
    return start << 16 | slot << 8 | windows


def _unpack_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return runs >> 16, runs >> 8 & 255, runs & 255


def _summarize_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int, slots: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's anchors, negating runs whose anchor repeats locally to flag them as candidates.

    One run keeps the anchor so other tasks can match it, and the rest get salted keys. This
    prevents shuffle skew, however common an anchor is.
    """
    blocks = iter_text_blocks(batches, ANCHOR_BLOCK_BYTES)
    block_anchors = (_select_anchors(block, min_bytes, slots) for block in blocks)
    while chunk := list(islice(block_anchors, BLOCKS_PER_SUMMARY)):
        anchors, ids, tiebreakers, runs = np.hstack(chunk)
        order = np.argsort(anchors, kind="stable")
        is_duplicate = anchors[order[1:]] == anchors[order[:-1]]
        duplicates = order[1:][is_duplicate]
        runs[np.union1d(duplicates, order[:-1][is_duplicate])] *= -1
        salt = mix(
            mix(ids[duplicates].view(np.uint64)) + runs[duplicates].view(np.uint64)
        )
        anchors[duplicates] = mix(salt + duplicates.view(np.uint64)).view(np.int64)
        yield pa.record_batch(
            {"anchor": anchors, "id": ids, "tie": tiebreakers, "run": runs}
        )


def _select_anchors(block: pa.RecordBatch, min_bytes: int, slots: int) -> np.ndarray:
    """Return stacked anchor hashes, ids, tiebreakers and packed runs for all windows in a block.

    A window's anchor starts within its first `slots` bytes. The slot increases as the window
    slides toward its anchor, so equal windows have equal slots.
    """
    data, offsets = flatten_to_bytes(block["text"])
    window_counts = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    if not window_counts.any():
        return np.empty((4, 0), np.int64)
    words = sliding_value_view(data, "<u8")
    minimizers = (words * np.uint64(0x9E3779B97F4A7C15)).view(np.int64) & -(2**32)
    minimizers |= np.arange(len(minimizers))
    for step in range(slots.bit_length() - 1):
        minimizers = np.minimum(minimizers[: -(2**step)], minimizers[2**step :])

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets] = is_boundary[offsets[:-1] + window_counts] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    is_valid = boundaries[:-1] < offsets[rows] + window_counts[rows]
    starts, windows, rows = (
        boundaries[:-1][is_valid],
        np.diff(boundaries)[is_valid],
        rows[is_valid],
    )

    anchor_starts = minimizers[starts] & (2**32 - 1)
    anchors = _hash_substrings(data, anchor_starts, min_bytes - slots + 1)
    runs = _pack_runs(
        starts - offsets[rows], slots - 1 - (anchor_starts - starts), windows
    )
    return np.stack(
        [anchors, *(block[name].to_numpy()[rows] for name in DOC_KEY), runs]
    )


def _hash_substrings(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    words = sliding_value_view(data, "<u8")
    last_offset = size - HASHED_BYTES
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, last_offset, HASHED_BYTES), last_offset):
        hashes = mix(hashes + words[starts + offset])
    return hashes.view(np.int64)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of each candidate run, deduplicating identical segments within a text."""
    for block in iter_text_blocks(batches):
        rows = []
        for doc_id, tiebreaker, text, runs in zip(
            *block.to_pydict().values(), strict=True
        ):
            runs_desc = zip(
                *np.stack(_unpack_runs(np.sort(runs)[::-1])).tolist(), strict=True
            )
            segments = {
                text[start : start + windows + min_bytes - 1]: (start, slot)
                for start, slot, windows in runs_desc
            }
            rows += [
                (doc_id, tiebreaker, *pos, segment) for segment, pos in segments.items()
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, SEGMENT_TYPE))


def _partition_segments(
    segments_df: DataFrame, min_bytes: int, width: int, limit: int
) -> Iterator[DataFrame]:
    """Yield distinct segments in groups of at most `limit`, with equal windows in the same `group`.

    A segment's windows fall in one cell of `width` slots. The group key hashes that cell and the
    bytes covered by all of its windows. Narrower cells cover more bytes, up to a whole window.
    """
    overlap = f"substring(text, {width} - slot % {width}, {min_bytes - width + 1})"
    distinct_df = checkpoint_step(
        segments_df.groupBy(
            F.expr(f"xxhash64({width}, slot DIV {width}, {overlap})").alias("group"),
            "slot",
            "text",
        )
        .agg(F.min(F.struct(*DOC_KEY, "start")).alias("first"))
        .select("group", "first.*", "slot", "text")
    )
    skewed_df = checkpoint_step(
        distinct_df.groupBy("group").count().filter(F.col("count") > limit)
    )
    if width == 1 or skewed_df.isEmpty():
        yield distinct_df
        return
    yield distinct_df.join(skewed_df, "group", "left_anti")
    width //= FAN_OUT
    split_df = (
        distinct_df.join(skewed_df, "group", "left_semi")
        .selectExpr("*", f"slot + length(text) - {min_bytes} AS last")
        .selectExpr(
            "*", f"explode(sequence(slot - slot % {width}, last, {width})) AS cell"
        )
        .selectExpr(
            "*",
            "greatest(cell, slot) AS low",
            f"least(cell + {width - 1}, last) AS high",
        )
        .selectExpr(
            *DOC_KEY,
            "start + low - slot AS start",
            "low AS slot",
            f"substring(text, low - slot + 1, high - low + {min_bytes}) AS text",
        )
    )
    yield from _partition_segments(split_df, min_bytes, width, limit)


def _find_first_occurrence_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int, slots: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows. Segments must be sorted by group and position."""
    for batch in rebatch_by_key(batches, "group"):
        is_shared = _shared_cell_mask(batch, min_bytes, min(slots, NARROW_CELL_SLOTS))
        unique = batch.filter(~is_shared)
        shared = batch.filter(is_shared)
        # Windows within a segment have different slots, so they cannot duplicate each other.
        yield _runs(
            unique, 0, np.diff(flatten_to_bytes(unique["text"])[1]) - min_bytes + 1
        )
        bounds = np.append(find_run_starts(shared["group"].to_numpy()), len(shared))
        for groups in iter_bounded_slices(
            flatten_to_bytes(shared["text"])[1][bounds], SUFFIX_ARRAY_BYTES
        ):
            block = shared[bounds[groups.start] : bounds[groups.stop]]
            data, offsets = flatten_to_bytes(block["text"])
            starts, ends = _find_true_runs(
                mark_first_occurrences(data, offsets, min_bytes)
            )
            rows = np.searchsorted(offsets, starts, side="right") - 1
            yield _runs(block.take(rows), starts - offsets[rows], ends - starts)


def _shared_cell_mask(
    segments: pa.RecordBatch, min_bytes: int, width: int
) -> np.ndarray:
    """Flag segments that would still share a group after splitting into cells of `width` slots."""
    data, offsets = flatten_to_bytes(segments["text"])
    slot = segments["slot"].to_numpy()
    counts = (slot + np.diff(offsets) - min_bytes) // width - slot // width + 1
    rows = np.repeat(np.arange(len(segments)), counts)
    cells = expand_ranges(slot // width, counts)
    overlap_starts = offsets[rows] + (cells + 1) * width - 1 - slot[rows]
    keys = _hash_substrings(data, overlap_starts, min_bytes - width + 1) + cells
    _, key_indices, key_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    return np.logical_or.reduceat(
        key_counts[key_indices] > 1, lengths_to_offsets(counts)[:-1]
    )


def mark_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Mark where each distinct window first starts, ignoring windows that cross a text boundary."""
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    suffixes = build_suffix_array(data.tobytes())
    suffixes = suffixes[remaining_bytes[suffixes] >= min_bytes]
    windows = sliding_value_view(data, f"S{min_bytes}")[suffixes]
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffixes, find_run_starts(windows))] = True
    return is_first


def _runs(
    segments: pa.RecordBatch, offset: np.ndarray | int, windows: np.ndarray
) -> pa.RecordBatch:
    start = segments["start"].to_numpy() + offset
    return pa.record_batch(
        [
            segments["id"],
            segments["tie"],
            start.astype(np.int32),
            windows.astype(np.int32),
        ],
        names=[*DOC_KEY, "start", "windows"],
    )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the starts and exclusive ends of runs of True values as a two-row array."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _merge_repeated_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's candidate windows into byte spans, excluding first occurrences."""

    def build_spans(
        runs: pa.ListScalar, first_runs: pa.ListScalar
    ) -> list[tuple[int, int]]:
        starts, _, windows = _unpack_runs(runs.values.to_numpy())
        is_duplicate = np.zeros((starts + windows).max(), bool)
        is_duplicate[expand_ranges(starts, windows)] = True
        if first_runs.is_valid:
            is_duplicate[
                expand_ranges(*(f.to_numpy() for f in first_runs.values.flatten()))
            ] = False
        starts, ends = _find_true_runs(is_duplicate)
        ends = ends + min_bytes - 1
        mergeable = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, mergeable + 1)
        ends = np.delete(ends, mergeable)
        return list(zip(starts.tolist(), ends.tolist(), strict=True))

    for batch in batches:
        spans = pa.array(
            list(map(build_spans, batch["runs"], batch["firsts"])), SPANS_TYPE
        )
        yield batch.select(DOC_KEY).append_column("spans", spans)
