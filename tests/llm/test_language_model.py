from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.language_model import score_documents
from tests.llm.samples import (
    create_docs_df,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
)


class SequentialContextTree:
    """Reference implementation of context-tree weighting (CTW), updated one bit at a time."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def code(self, text, learn):
        """Return the natural log probability of `text`, updating the tree if `learn` is set."""
        data = b"\n" * self.depth + " ".join(tokenize_lowercase(text)).encode() + b"\n"
        log_prob = 0.0
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index, bit in enumerate(map(int, bits)):
                delta = 0.0
                for depth in range(self.depth, -1, -1):
                    key = data[offset - depth : offset], bits[:bit_index]
                    counts, log_kt, log_children, log_weighted = self.nodes[key]
                    log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
                    log_children += delta
                    log_mixture = (
                        log_kt
                        if depth == self.depth
                        else np.logaddexp(log_kt, log_children) - math.log(2)
                    )
                    delta = log_mixture - log_weighted
                    if learn:
                        self.nodes[key] = (
                            (counts[0] + 1 - bit, counts[1] + bit),
                            log_kt,
                            log_children,
                            log_mixture,
                        )
                log_prob += delta
        return log_prob


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 2 == 1


@pytest.mark.parametrize(("depth", "block_bytes"), [(4, 300), (2, 2**24)])
def test_scores_match_sequential_ctw(spark, depth, block_bytes):
    rows = [(doc_id, text and text[:300]) for doc_id, text in make_edge_case_rows()] + [
        (21, "ab " * 4500)
    ]
    tree = SequentialContextTree(depth)
    for doc_id, text in rows:
        if is_training_doc(doc_id):
            tree.code(text, learn=True)
    scored = score_documents(
        create_docs_df(spark, rows), F.expr("pmod(doc_id, 2) = 1"), depth, block_bytes
    )
    results = scored.collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.score == pytest.approx(
            tree.code(row.text, False) / math.log(10), rel=1e-7
        )


def test_unigram_baseline_matches_brute_force(spark, like_a_cluster):
    rows = make_edge_case_rows()
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for token in [*tokenize_lowercase(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for row in score_documents(
        create_docs_df(spark, rows), F.expr("pmod(doc_id, 2) = 1")
    ).collect():
        token_counts = [
            counts[token] for token in [*tokenize_lowercase(row.text), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        )


def test_unseen_prose_has_fewer_bits_per_byte_than_reversed_text(spark):
    rows = [
        (1, generate_text(1, 5000)),
        (2, generate_text(2, 200)),
        (3, generate_text(2, 200)[::-1]),
    ]
    scored = score_documents(create_docs_df(spark, rows), F.col("doc_id") == 1)
    bits_per_byte = dict(scored.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[2] < 3 < 5 < bits_per_byte[3]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = score_documents(
        create_docs_df(spark, [(1, "Some text"), (2, None)]), F.lit(False)
    )
    assert (
        scored.select("n_known", "base_score", "bits_per_byte").collect()
        == [(0, 0, 8)] * 2
    )
