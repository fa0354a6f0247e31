from __future__ import annotations

import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.passages import find_repeated_passages, remove_repeated_passages
from starmart.llm.suffix_array import build_suffix_array
from tests.llm.samples import (
    create_docs_df,
    deduplicate_and_sort,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows


@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from(b"\0ab\xff"), max_size=200).map(bytes)
)
def test_suffix_array_is_sorted(text):
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("seed", range(5))
def test_suffix_array_handles_nested_repeats(seed):
    rng, parts = random.Random(seed), [b"a", b"b"]
    while len(parts[-1]) < 1500:
        parts.append(b"".join(rng.choices(parts, k=3)))
    text = parts[-1]
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def reference_passages(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = [True] * window_size
            seen.add(data[start : start + window_size])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            kept_bytes,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, window_size, **options):
    actual = find_repeated_passages(create_docs_df(spark, rows), window_size, **options)
    assert_rows(
        actual.selectExpr("doc_id", "size(removed_spans)", "kept_bytes"),
        reference_passages(rows, window_size),
    )


def test_edge_case_rows_and_length_threshold_match_brute_force(spark):
    ascii_text = generate_text(20, 200).encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_rows(),
        (20, ascii_text),
        (21, f"#{ascii_text[10:109]}#"),
        (22, f"#{ascii_text[210:310]}#"),
        (23, ascii_text[500:600] + ascii_text[400:500]),
        (24, ascii_text[700:760]),
        (25, ascii_text[760:820]),
    ]
    assert_matches_brute_force(spark, rows, 100)


def test_splitting_skewed_anchor_groups_preserves_matches(spark, like_a_cluster):
    rng = random.Random(1)
    boilerplate = generate_text(30, 40)[:70]

    def generate_context():
        return "".join(rng.choices(["a", "a", "a", "a", "a", "b"], k=50))

    rows = [
        (doc_id, generate_context() + boilerplate + generate_context())
        for doc_id in range(200)
    ]
    assert_matches_brute_force(spark, rows, 100, group_limit=2)


@pytest.mark.parametrize("width", [8, 24])
def test_short_windows_over_small_alphabet_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("\0\0\0\0a", k=doc_id * 7)))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, rows, width)


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(40, 60)
    rows = [
        (1, f"é{passage}é"),
        (2, f"x©{passage}èy"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    assert_rows(
        remove_repeated_passages(create_docs_df(spark, rows)),
        [rows[0], (2, "xy"), *rows[3:]],
    )
