"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines within k edits become equal when at most k characters are deleted from each. These
deletion variants are hashed into join keys, and each match is verified against the original lines.
Two optimizations reduce the cost without changing the result:

- Exact duplicates are reduced to their first occurrence, so common lines do not become hot keys.
- If a line is split into k + 1 segments, k edits leave at least one intact. A line that shares no
  segment with another line at a compatible position and length has no near duplicate, so it emits
  no variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import mix
from starmart.llm.corpus import DOC_KEY, Corpus, checkpoint_step
from starmart.operators.frames import prepare_for_skew_join

LINE_POSITION_COLUMNS = [*DOC_KEY, "number"]
NON_BLANK_PATTERN = r"\S"
VARIANT_BATCH_SIZE = 2**16


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove the lines flagged by `find_repeated_lines` from each `text`.

    A document is dropped if all its non-blank lines are removed. Documents with no removed lines
    are unchanged, even if their text is null or blank. `n_chars`, if present, is recomputed for
    edited documents.
    """
    corpus = Corpus(docs)
    rows = _deduplicate_lines(corpus, max_edits).filter(
        "size(kept) > 0 OR size(removed) = 0"
    )
    return corpus.restore_edited(rows, F.size("removed") > 0)


def find_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines from each `text`, and add `n_lines` and `removed_lines`.

    Lines are split on line feeds and numbered from 0. A line is removed if any earlier input line,
    in the same or an earlier document, is within `max_edits` code point insertions, deletions or
    substitutions. Blank lines are always kept, null text stays null, and duplicate rows get the
    same result. A candidate line of n code points generates about n ** max_edits keys.
    """
    corpus = Corpus(docs)
    return corpus.restore(
        _deduplicate_lines(corpus, max_edits),
        n_lines=F.size("lines").cast("bigint"),
        removed_lines=F.col("removed"),
    )


def _deduplicate_lines(corpus: Corpus, max_edits: int) -> DataFrame:
    """Return corpus rows with `lines`, `kept` and `removed` line numbers, and deduplicated text."""
    split_lines = F.split(corpus.text, "\n")
    first_occurrences = checkpoint_step(
        _find_first_occurrences(
            corpus.rows.select(*DOC_KEY, split_lines.alias("lines")), max_edits
        )
    )
    retained_positions = first_occurrences.select(*LINE_POSITION_COLUMNS)
    if max_edits:
        candidate_line_numbers = _collect_line_numbers(
            _find_candidate_lines(first_occurrences), "numbers"
        )
        candidate_lines = checkpoint_step(
            corpus.rows.select(*DOC_KEY, "text")
            .join(prepare_for_skew_join(candidate_line_numbers), DOC_KEY)
            .select(*DOC_KEY, "numbers", split_lines.alias("lines"))
            .selectExpr(
                *DOC_KEY,
                "inline(transform(numbers, at -> (at AS number, lines[at] AS line)))",
            )
            .distinct()
            .select(
                F.monotonically_increasing_id().alias("line_id"),
                F.struct(*LINE_POSITION_COLUMNS).alias("place"),
                F.make_valid_utf8("line").alias("line"),
            )
        )
        retained_positions = retained_positions.join(
            checkpoint_step(_find_near_duplicate_lines(candidate_lines, max_edits)),
            LINE_POSITION_COLUMNS,
            "left_anti",
        )
    # Filter pushdown inlines `lines`, so indexing into it would re-split the text for every line.
    non_blank_line_numbers = F.array_compact(
        F.transform(
            "lines", lambda line, index: F.when(line.rlike(NON_BLANK_PATTERN), index)
        )
    )
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])"
    return (
        corpus.rows.join(
            prepare_for_skew_join(_collect_line_numbers(retained_positions, "kept")),
            DOC_KEY,
            "left",
        )
        .withColumns({"lines": split_lines, "kept": F.coalesce("kept", F.array())})
        .withColumn("removed", F.array_except(non_blank_line_numbers, "kept"))
        .withColumn(
            "text",
            F.expr(
                f"IF(size(removed) = 0, text, array_join({remaining_lines_sql}, '\\n'))"
            ),
        )
    )


def _collect_line_numbers(positions: DataFrame, output_column: str) -> DataFrame:
    return positions.groupBy(*DOC_KEY).agg(F.collect_set("number").alias(output_column))


def _find_first_occurrences(docs: DataFrame, max_edits: int) -> DataFrame:
    """Deduplicate lines by 128-bit digest; return first positions and blocking keys (`parts`)."""
    return (
        docs.select(*DOC_KEY, F.posexplode_outer("lines").alias("number", "line"))
        .filter(F.col("line").rlike(NON_BLANK_PATTERN))
        .withColumn("size", F.length("line"))
        .select(
            F.xxhash64("line").alias("high"),
            F.xxhash64("size", "line").alias("low"),
            F.struct(
                *LINE_POSITION_COLUMNS,
                F.array(*_build_blocking_keys(max_edits)).alias("parts"),
            ).alias("first"),
        )
        .groupBy("high", "low")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _build_blocking_keys(max_edits: int) -> Iterator[Column]:
    """Yield blocking keys such that any two lines within `max_edits` share at least one.

    For each possible length of an equal-length or shorter match, the keys hash the substrings
    that could align with that match's segments (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    for length_diff in range(max_edits + 1):
        match_length = f"greatest(size - {length_diff}, 0)"
        for segment in range(max_edits + 1):
            start, end = (
                f"({match_length} * {boundary}L DIV {max_edits + 1})"
                for boundary in (segment, segment + 1)
            )
            remaining_segments = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining_segments),
                min(segment, length_diff + remaining_segments) + 1,
            ):
                substring = (
                    f"substring(line, int({start} + {shift + 1}), int({end} - {start}))"
                )
                yield F.expr(f"xxhash64({match_length}, {segment}, {substring})")


def _find_candidate_lines(first_occurrences: DataFrame) -> DataFrame:
    blocking_keys = first_occurrences.select(
        *LINE_POSITION_COLUMNS, F.explode("parts").alias("part")
    )
    shared_keys = checkpoint_step(
        blocking_keys.groupBy("part").count().filter("count > 1").select("part")
    )
    return blocking_keys.join(shared_keys, "part", "left_semi")


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of the distinct `lines` that are within `max_edits` of an earlier one.

    A variant records the gaps where characters were deleted. For two lines that share a variant,
    the edit count is the size of the union of their gaps, since a shared gap is one substitution.
    Lines with the same variant and gaps are therefore interchangeable, so only the earliest is
    joined. The number of lines per variant is bounded by the alphabet, not by the corpus size.
    """
    variants = (
        lines.select("line_id", "line")
        .repartition(
            int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "line_id"
        )
        .mapInArrow(
            partial(_iter_variant_batches, max_edits=max_edits),
            "variant bigint, gaps array<int>, line_id bigint",
        )
    )
    variant_window = Window.partitionBy("variant")
    shared_variants = checkpoint_step(
        variants.withColumn(
            "is_shared",
            F.min("line_id").over(variant_window)
            < F.max("line_id").over(variant_window),
        )
        .filter("is_shared")
        .join(lines.select("line_id", "place"), "line_id")
        .select("variant", "gaps", F.struct("place", "line_id").alias("later"))
    )
    earliest_lines = shared_variants.groupBy(
        "variant", F.col("gaps").alias("other_gaps")
    ).agg(F.min("later").alias("earlier"))
    candidate_pairs = (
        shared_variants.join(prepare_for_skew_join(earliest_lines), "variant")
        .filter(
            f"earlier < later AND size(array_union(gaps, other_gaps)) <= {max_edits}"
        )
        .selectExpr("later.line_id", "earlier.line_id AS other_id")
        .distinct()
    )

    def verify_edit_distance(later: pa.Array, earlier: pa.Array) -> pa.Array:
        pairs = zip(map(code_points, later), map(code_points, earlier), strict=True)
        return pa.array(
            [is_within_edit_distance(*pair, max_edits) for pair in pairs], pa.bool_()
        )

    return (
        candidate_pairs.join(lines, "line_id")
        .join(lines.selectExpr("line_id AS other_id", "line AS other"), "other_id")
        .filter(
            F.arrow_udf(verify_edit_distance, "boolean").asNondeterministic()(
                "line", "other"
            )
        )
        .select("place.*")
    )


def code_points(line: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(line.as_py().encode("utf-32-le"), "<u4")


def _iter_variant_batches(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        for line_id, line in zip(
            batch["line_id"].to_pylist(), batch["line"], strict=True
        ):
            for keys, gaps in iter_deletion_variants(code_points(line), max_edits):
                offsets = np.arange(len(keys) + 1, dtype=np.int32) * gaps.shape[1]
                gap_lists = pa.ListArray.from_arrays(
                    offsets, gaps.astype(np.int32).ravel()
                )
                line_ids = np.full(len(keys), line_id)
                buffer.append(
                    pa.record_batch(
                        {"variant": keys, "gaps": gap_lists, "line_id": line_ids}
                    )
                )
                n_buffered_rows += len(keys)
                if n_buffered_rows >= VARIANT_BATCH_SIZE:
                    yield pa.concat_batches(buffer)
                    buffer, n_buffered_rows = [], 0
    yield from buffer


def iter_deletion_variants(
    line: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of hashes and gaps for all variants with up to `max_edits` code points deleted.

    A hash is a sum of one term per (code point, position) pair, so it can be computed from prefix
    sums without building the variant. Multiple deletions at the same gap get distinct gap ids.
    """
    terms = (line.astype(np.uint64) << 32) + np.arange(
        1, len(line) + 1, dtype=np.uint64
    )
    prefix_sums = np.zeros((max_edits + 1, len(line) + 1), np.uint64)
    for left_shift, sums in enumerate(prefix_sums):
        np.cumsum(mix(terms - np.uint64(left_shift)), out=sums[1:])
    yield prefix_sums[0, -1:].view(np.int64), np.empty((1, 0), np.int64)
    for n_deletions in range(1, max_edits + 1):
        position_iter = chain.from_iterable(combinations(range(len(line)), n_deletions))
        while len(
            flat_positions := np.fromiter(
                islice(position_iter, n_deletions * VARIANT_BATCH_SIZE), np.int64
            )
        ):
            deleted_positions = flat_positions.reshape(-1, n_deletions)
            keys = np.full(len(deleted_positions), prefix_sums[n_deletions, -1])
            gaps = (deleted_positions - np.arange(n_deletions)) * max_edits
            for i, positions in enumerate(deleted_positions.T):
                keys += prefix_sums[i, positions] - prefix_sums[i + 1, positions + 1]
                if i:
                    gaps[:, i] = np.maximum(gaps[:, i], gaps[:, i - 1] + 1)
            yield keys.view(np.int64), gaps


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check if the Levenshtein distance is at most `max_edits`, in time linear in input length."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatches = np.flatnonzero(left[: len(right)] != right[: len(left)])
    if not len(mismatches):
        return True
    first_mismatch = mismatches[0]
    return max_edits > 0 and any(
        is_within_edit_distance(
            left[first_mismatch + skip_left :],
            right[first_mismatch + skip_right :],
            max_edits - 1,
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )
