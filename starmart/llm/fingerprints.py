"""Document fingerprints as invertible Bloom lookup tables (IBLTs), using only SQL functions.

Each distinct paragraph digest is added to one cell in each of three subtables. Subtracting two
tables cancels the paragraphs that both versions share, and peeling pure cells (those with a single
digest) recovers the rest (Goodrich and Mitzenmacher, 2011). Tables are stored sparsely as sorted
non-empty cells, so a retry with a much larger table costs no more than the first attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import Corpus

NUM_HASHES = 3
PEELING_PASSES = 8
GROWTH_FACTOR = 8
MAX_DECODE_ATTEMPTS = 10
CELL_SCHEMA = "struct<cell: bigint, count: bigint, digest: bigint, check: int>"
PEELING_STATE_SCHEMA = f"struct<cells: array<{CELL_SCHEMA}>, found: array<struct<count: bigint, digest: bigint>>>"


def fingerprint_documents(docs: DataFrame, width: int = 32) -> DataFrame:
    """Add a `fingerprint` column: an IBLT of the paragraphs, with `width` cells per subtable.

    A paragraph is a non-blank line; order and duplicates are ignored. Null, empty and blank texts
    all get the fingerprint of the empty table. Rows are processed independently.
    """
    corpus = Corpus(docs)
    table = _table(paragraph_digests(corpus.text), F.lit(width))
    return corpus.restore(corpus.rows, fingerprint=_serialize(table, width))


def compare_versions(docs: DataFrame, width: int = 32, **versions: Column) -> DataFrame:
    """Add each text's `fingerprint` and a diff struct for each of its other `versions`.

    The struct has that version's `fingerprint`, the `removed` and `added` paragraph digests, the
    number of decode `attempts`, and `likeness`: the Jaccard similarity of the paragraph sets, or 1
    if both are empty. Null text is treated as empty. Rows are processed independently. The struct
    is null if decoding fails even at the largest table size.
    """
    version_texts = {
        f"text_{index}": text for index, text in enumerate(versions.values(), 1)
    }
    corpus = Corpus(docs, **version_texts)
    text_columns = list(enumerate(["text", *version_texts]))
    rows = corpus.rows.withColumns(
        {
            f"digests_{index}": paragraph_digests(F.col(name))
            for index, name in text_columns
        }
    ).withColumns(
        {
            f"table_{index}": _table(F.col(f"digests_{index}"), F.lit(width))
            for index, _ in text_columns
        }
    )
    return corpus.restore(
        rows,
        fingerprint=_serialize(F.col("table_0"), width),
        **{
            name: _decode_difference(index, width)
            for index, name in enumerate(versions, 1)
        },
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct XXH64 digests of a text's paragraphs."""
    lines = F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")
    paragraphs = F.filter(lines, lambda line: line.rlike(r"\S"))
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def _decode_difference(version_index: int, width: int) -> Column:
    """Decode the difference of two fingerprints, retrying with larger tables on failure."""
    base_digests = F.col("digests_0")
    other_digests = F.col(f"digests_{version_index}")

    def try_decode(attempt: Column) -> Column:
        scaled_width = (width * F.pow(F.lit(GROWTH_FACTOR), attempt)).cast("bigint")
        stored = F.concat(
            "table_0", F.transform(f"table_{version_index}", _negate_cell)
        )
        rebuilt = F.concat(
            _table(base_digests, scaled_width),
            F.transform(_table(other_digests, scaled_width), _negate_cell),
        )
        difference = _sum_cells(F.when(attempt == 0, stored).otherwise(rebuilt))
        return _evaluate_once(
            scaled_width,
            lambda subtable_width: _peel_pure_cells(difference, subtable_width),
        )

    def retry(state: Column, attempt: Column) -> Column:
        next_state = F.struct(
            (attempt + 1).alias("attempts"), try_decode(attempt).alias("peeling")
        )
        return F.when(F.size(state["peeling"]["cells"]) == 0, state).otherwise(
            next_state
        )

    def build_result(state: Column) -> Column:
        decoded = state["peeling"]["found"]
        removed, added = (
            F.sort_array(F.filter(decoded, predicate)["digest"])
            for predicate in (
                lambda entry: entry["count"] > 0,
                lambda entry: entry["count"] < 0,
            )
        )
        total_size = F.size(base_digests) + F.size(other_digests)
        similarity = F.try_divide(
            total_size - F.size(decoded), total_size + F.size(decoded)
        )
        return F.when(
            F.size(state["peeling"]["cells"]) == 0,
            F.struct(
                _serialize(F.col(f"table_{version_index}"), width).alias("fingerprint"),
                removed.alias("removed"),
                added.alias("added"),
                state["attempts"].alias("attempts"),
                F.coalesce(similarity, F.lit(1.0)).alias("likeness"),
            ),
        )

    initial_state = F.struct(
        F.lit(0).alias("attempts"),
        F.lit(None).cast(PEELING_STATE_SCHEMA).alias("peeling"),
    )
    return F.aggregate(
        F.lit(list(range(MAX_DECODE_ATTEMPTS))), initial_state, retry, build_result
    )


def _peel_pure_cells(difference: Column, width: Column) -> Column:
    """Iteratively peel digests from pure cells and return a `PEELING_STATE_SCHEMA` struct."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (cell["check"] == F.hash(cell["digest"]))

    def remove_entries(state: Column, pure_entries: Column) -> Column:
        negated_cells = F.transform(
            pure_entries,
            lambda entry: _digest_to_cells(entry["digest"], -entry["count"], width),
        )
        return F.struct(
            _sum_cells(F.concat(state["cells"], F.flatten(negated_cells))).alias(
                "cells"
            ),
            F.concat(state["found"], pure_entries).alias("found"),
        )

    def peel_once(state: Column, _: Column) -> Column:
        pure_entries = F.transform(
            F.filter(state["cells"], is_pure),
            lambda cell: F.struct(
                cell["count"].alias("count"), cell["digest"].alias("digest")
            ),
        )
        peeled = _evaluate_once(
            F.array_distinct(pure_entries),
            lambda entries: remove_entries(state, entries),
        )
        return F.when(F.exists(state["cells"], is_pure), peeled).otherwise(state)

    initial_state = F.struct(difference, F.array()).cast(PEELING_STATE_SCHEMA)
    return F.aggregate(F.lit(list(range(PEELING_PASSES))), initial_state, peel_once)


def _table(digests: Column, width: Column) -> Column:
    one = F.lit(1).cast("bigint")
    return _sum_cells(
        F.flatten(
            F.transform(digests, lambda digest: _digest_to_cells(digest, one, width))
        )
    )


def _digest_to_cells(digest: Column, count: Column, width: Column) -> Column:
    """Return the cell entries for a digest, one per subtable."""
    cells = (
        F.pmod(F.xxhash64(digest, F.lit(subtable)), width) * NUM_HASHES + subtable
        for subtable in range(NUM_HASHES)
    )
    return F.array(*(_make_cell(cell, count, digest, F.hash(digest)) for cell in cells))


def _make_cell(cell: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        cell.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _negate_cell(cell: Column) -> Column:
    return _make_cell(cell["cell"], -cell["count"], cell["digest"], cell["check"])


def _sum_cells(entries: Column) -> Column:
    """Aggregate entries by cell and drop the cells that cancel out."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        digest, checksum = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digest", "check")
        )
        return _make_cell(
            entry["cell"], acc["count"] + entry["count"], digest, checksum
        )

    def sum_runs(sorted_entries: Column) -> Column:
        def get_run_end(entry: Column, index: Column) -> Column:
            return F.when(
                ~F.get(sorted_entries, index + 1)["cell"].eqNullSafe(entry["cell"]),
                index + 1,
            )

        def sum_run(run_ends: Column, run_index: Column) -> Column:
            start = F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))
            rest = F.slice(
                sorted_entries, start + 2, F.get(run_ends, run_index) - start - 1
            )
            return F.aggregate(rest, F.get(sorted_entries, start), merge_entry)

        return _evaluate_once(
            F.array_compact(F.transform(sorted_entries, get_run_end)),
            lambda run_ends: F.transform(
                run_ends, lambda _, run_index: sum_run(run_ends, run_index)
            ),
        )

    return F.filter(
        _evaluate_once(F.sort_array(entries), sum_runs),
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["check"] != 0),
    )


def _serialize(table: Column, width: int) -> Column:
    """Serialize a table as its shape followed by four hexadecimal numbers per non-empty cell."""

    def format_cell(cell: Column) -> Column:
        checksum = cell["check"].bitwiseAND(F.lit(2**32 - 1))
        return F.concat_ws(
            ".", *map(F.hex, (cell["cell"], cell["count"], cell["digest"], checksum))
        )

    return F.lower(
        F.concat_ws(
            ":", F.lit(f"{NUM_HASHES}x{width}"), F.transform(table, format_cell)
        )
    )


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` only once, even if `body` references it multiple times."""
    return F.get(F.transform(F.array(value), body), 0)
