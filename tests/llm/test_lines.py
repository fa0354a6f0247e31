from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.lines import (
    find_repeated_lines,
    remove_repeated_lines,
    is_within_edit_distance,
)
from tests.llm.samples import (
    create_docs_df,
    deduplicate_and_sort,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import assert_rows


def levenshtein(left, right):
    prev_costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        costs = [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
        prev_costs = costs
    return prev_costs[-1]


def reference_line_removals(rows, is_near_duplicate):
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        retained_lines, removed_indices = [], []
        for index, line in enumerate((text or "").split("\n")):
            if tokenize(line) and any(
                is_near_duplicate(line, seen_line) for seen_line in seen
            ):
                removed_indices.append(index)
            else:
                retained_lines.append(line)
            if tokenize(line):
                seen.add(line)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(retained_lines) + len(removed_indices),
            removed_indices,
        )
    return [results[row] for row in rows]


@given(*[st.lists(st.integers(0, 2), max_size=7)] * 2, st.integers(0, 3))
def test_edit_distance_check_matches_levenshtein(left, right, edits):
    is_within = is_within_edit_distance(np.array(left), np.array(right), edits)
    assert is_within == (levenshtein(left, right) <= edits)


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_dense_near_duplicates_match_brute_force(spark, like_a_cluster, edits):
    rng = random.Random(edits)

    def generate_line():
        return "".join(rng.choices("ab 漢😀", k=rng.randint(0, 5 + 3 * edits)))

    rows = [(i // 2, "\n".join(generate_line() for _ in range(6))) for i in range(60)]
    assert_rows(
        find_repeated_lines(create_docs_df(spark, rows), edits),
        reference_line_removals(
            rows, lambda left, right: levenshtein(left, right) <= edits
        ),
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows()
    expected = reference_line_removals(rows, lambda left, right: left == right)
    assert_rows(find_repeated_lines(create_docs_df(spark, rows)), expected)


def test_removes_chained_long_near_duplicates_and_drops_emptied_documents(spark):
    long_line = generate_text(1, 20_000, line_words=10**6)
    one_edit, two_edits = (
        long_line[:500] + long_line[501:],
        long_line[:500] + long_line[501:-1] + "#",
    )
    rows = [
        (1, long_line),
        (2, f"{one_edit}\n\nown line"),
        (3, two_edits),
        (4, f"##{long_line}"),
        (5, None),
    ]
    assert_rows(
        remove_repeated_lines(create_docs_df(spark, rows)),
        [rows[0], (2, "\nown line"), *rows[3:]],
    )


def test_deduplicates_documents_with_many_lines(spark):
    rows = [(1, "first line\nsecond one\n" * 100_000), (2, "second one\n" * 100_000)]
    assert_rows(
        remove_repeated_lines(create_docs_df(spark, rows)),
        [(1, "first line\nsecond one\n")],
    )
