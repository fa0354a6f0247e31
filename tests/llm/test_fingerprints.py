from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.llm.fingerprints import compare_versions, fingerprint_documents
from tests.llm.samples import create_docs_df, make_edge_case_rows, signed_hash, tokenize
from tests.support import get_physical_plan


def hash_lines(text):
    return {signed_hash(line) for line in (text or "").split("\n") if tokenize(line)}


def make_numbered_paragraphs(start, stop):
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


def run_version_comparison(spark, rows):
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, other string"
    ).coalesce(2)
    return compare_versions(docs, change=F.col("other"))


def test_peeling_recovers_exact_paragraph_diff(spark):
    edge_cases = make_edge_case_rows()
    rows = [
        (*row, new_text)
        for row, (_, new_text) in zip(edge_cases, edge_cases[1:] + edge_cases[:1])
    ]
    rows += [
        (
            size,
            make_numbered_paragraphs(0, size),
            make_numbered_paragraphs(size // 3, size + 4),
        )
        for size in range(0, 300, 7)
    ]
    result_df = run_version_comparison(spark, rows)
    results = result_df.collect()
    assert len(results) == len(rows) and "Python" not in get_physical_plan(result_df)
    for row in results:
        old = hash_lines(row.text)
        new = hash_lines(row.other)
        assert (row.change.removed, row.change.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.change.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.fingerprint == row.change.fingerprint) == (old == new)


def test_only_large_diffs_retry_with_larger_table(spark):
    rows = [
        (
            shift,
            make_numbered_paragraphs(0, 5000),
            make_numbered_paragraphs(shift, 5000 + shift),
        )
        for shift in (3, 2000)
    ]
    small_diff, large_diff = sorted(
        run_version_comparison(spark, rows).select("doc_id", "change.*").collect()
    )
    assert (small_diff.attempts, len(small_diff.added)) == (1, 3)
    assert (
        large_diff.attempts > 1
        and len(large_diff.added) == len(large_diff.removed) == 2000
    )
    assert large_diff.fingerprint.count(":") == 3 * 32


def test_equal_paragraph_sets_have_equal_fingerprints(spark):
    rows = [(1, "a\nb"), (2, "b\n\na\na"), (3, "a\nc"), (4, None), (5, " \n")]
    fingerprints = dict(
        fingerprint_documents(create_docs_df(spark, rows)).drop("text").collect()
    )
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]
    assert fingerprints[4] == fingerprints[5] == "3x32"
