from __future__ import annotations

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.jobs import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from starmart.llm.packing import (
    TextEncoder,
    assemble_sequences,
    pack_windows,
    multiway_differencing,
    pack_documents,
)
from tests.llm.samples import create_docs_df, make_edge_case_rows, generate_text
from tests.support import assert_rows


@pytest.mark.parametrize(("count", "loads"), [(2, [16, 14]), (3, [11, 11, 8])])
def test_multiway_differencing_returns_expected_loads(count, loads):
    windows = multiway_differencing(
        [(length, length) for length in (8, 7, 6, 5, 4)], count
    )
    assert (
        [load for load, _ in windows] == loads == [sum(items) for _, items in windows]
    )


def test_window_count_increases_on_overflow():
    assert len(pack_windows([8, 7, 6, 5, 4], capacity=15, most=5)) == 3
    assert pack_windows([8, 7, 6, 5, 4], capacity=15, most=2) is None


@given(st.lists(st.integers(1, 20), max_size=40))
def test_every_item_is_packed_once_within_capacity(lengths):
    windows = pack_windows(lengths, 20, len(lengths))
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 20 for window in windows)


def test_cached_word_encoding_matches_reference_tokenizer():
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    encoder = TextEncoder(Path(path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(path)
    fragments = [
        *"aAJsÉÿßΣİ.,'=1_ \n\x1c\xa0\u030c\u0338漢",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    assert encoder._is_wordwise

    @settings(max_examples=1000, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_encodings_match(texts):
        actual = [
            np.frombuffer(ids, "<u4")
            for ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert list(map(list, actual)) == expected

    assert_encodings_match()


def assert_packed(pieces, rows, tokenizer_file, capacity):
    """Assert that each token is packed once, with no gaps or overflow, and return the sequences."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    sequences = defaultdict(list)
    for piece in pieces.orderBy("offset").collect():
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(ids),
        )
        sequences[piece.sequence_id] += ids
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    assert actual == expected
    assert max(map(len, sequences.values())) <= capacity
    return sequences


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packs_edge_case_rows_without_losing_tokens(spark, name):
    pieces = pack_documents(
        create_docs_df(spark, make_edge_case_rows()),
        resolve_tokenizer_path(name),
        512,
        pool_pieces=100,
    )
    sequences = assert_packed(pieces, make_edge_case_rows(), name, 512)
    for sequence_id, num_tokens, ids in assemble_sequences(
        pieces, 512, pad_id=7
    ).collect():
        padding = [] if num_tokens.bit_count() == 1 else [7] * (512 - num_tokens)
        assert np.frombuffer(ids, "<u4").tolist() == sequences[sequence_id] + padding


def test_splits_duplicates_just_over_half_capacity_to_reduce_padding(spark):
    rows = [(1, "the " * 130)] * 300
    pieces = pack_documents(
        create_docs_df(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER_FILE), 256
    )
    sequences = assert_packed(pieces, rows, WORD_TOKENIZER_FILE, 256)
    assert len(sequences) <= math.ceil(300 * 131 / 256 / 0.98)


def test_packing_distinct_rows_is_independent_of_partitioning(spark):
    docs = create_docs_df(
        spark, [(i % 70, generate_text(i % 80, i % 80)) for i in range(560)]
    )
    original_result, repartitioned_result = (
        pack_documents(
            df, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 256, pool_pieces=200
        )
        for df in (docs, docs.repartition(5, "text"))
    )
    assert_rows(original_result, repartitioned_result)


def test_duplicate_rows_are_distributed_across_pools(spark):
    docs = create_docs_df(spark, [(1, "again")] * 1000)
    pieces = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), pool_pieces=100
    )
    assert (
        max(count for _, count in pieces.groupBy("sequence_id").count().collect()) < 150
    )
