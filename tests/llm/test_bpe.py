from __future__ import annotations

import base64
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.arrays import to_binary_array, flatten_to_bytes
from starmart.llm.bpe import Vocabulary, bpe_decode, bpe_encode
from starmart.llm.jobs import BYTE_RANKS_FILE, resolve_tokenizer_path
from starmart.llm.pretokenizer import find_piece_starts
from tests.llm.samples import create_docs_df, make_edge_case_rows
from tests.support import assert_rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def vocabulary():
    return Vocabulary(Path(resolve_tokenizer_path(BYTE_RANKS_FILE)).read_bytes())


@cache
def library():
    entries = map(
        bytes.split,
        Path(resolve_tokenizer_path(BYTE_RANKS_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_uint32(values):
    return np.array(values, "<u4").tobytes()


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.text("''''   stmdrvellxS1²!\n\t \x1cé漢😀", max_size=14), max_size=4)
)
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = flatten_to_bytes(pa.array(texts, pa.string()))
    pieces = to_binary_array(
        data, np.append(find_piece_starts(data, offsets), len(data))
    )
    expected = [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert pieces.to_pylist() == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=30) | st.text("aeht ", max_size=300), min_size=1, max_size=3
    )
)
def test_encoding_matches_tiktoken_and_round_trips(texts):
    ids = vocabulary().encode(pa.array(texts)).field("token_ids")
    assert ids.to_pylist() == [
        pack_uint32(library().encode_ordinary(text)) for text in texts
    ]
    assert vocabulary().decode(ids).to_pylist() == [text.encode() for text in texts]


def test_decode_raises_on_unknown_token_ids():
    with pytest.raises(IndexError):
        vocabulary().decode(pa.array([pack_uint32([10**6])]))


def test_edge_case_rows_round_trip_with_token_offsets(spark):
    rows = [*make_edge_case_rows(), (20, "<|endoftext|>"), (21, "ab" * 40_000)]
    ranks_file = BYTE_RANKS_FILE
    expected = []
    for doc_id, text in rows:
        ids = library().encode_ordinary(text or "")
        offsets = [
            *accumulate(map(len, library().decode_tokens_bytes(ids)), initial=0)
        ][:-1]
        expected.append(
            (
                doc_id,
                text,
                len(ids),
                pack_uint32(ids),
                pack_uint32(offsets),
                (text or "").encode(),
            )
        )
    encoded = bpe_encode(
        create_docs_df(spark, rows), resolve_tokenizer_path(ranks_file)
    )
    assert_rows(bpe_decode(encoded, resolve_tokenizer_path(ranks_file)), expected)
