"""Byte-level BPE encoding and decoding using a table of merge ranks.

Ids and offsets are packed as little-endian unsigned 32-bit integers, the layout that training
data loaders memory-map. Encoding and decoding both work row by row and need no shuffle.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    map_texts,
    lengths_to_offsets,
)
from starmart.llm.corpus import Corpus
from starmart.llm.pretokenizer import find_piece_starts
from starmart.session import ship_library

ID_TYPE = np.dtype("<u4")
PIECE_CACHE_SIZE = 2**18
BLOCK_BYTES = 2**20


def bpe_encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenize documents, adding `n_tokens`, `token_ids` and `token_offsets` (start byte offsets).

    Each line of `ranks_file` holds a base64 token and its rank. There are no special tokens. Null
    and empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, so null ids and duplicate rows need no special handling.
    """
    corpus = Corpus(docs)
    ranks = _broadcast_ranks(docs, ranks_file)
    encoded = map_texts(
        F.make_valid_utf8(corpus.text),
        lambda texts: _get_vocabulary(ranks.value).encode(texts),
        "n_tokens bigint, token_ids binary, token_offsets binary",
        BLOCK_BYTES,
    )
    return corpus.restore_fields(corpus.rows, encoded)


def bpe_decode(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Null ids decode to empty bytes.

    The result is binary because a token sequence may start or end inside a multi-byte character.
    """
    ranks = _broadcast_ranks(df, ranks_file)
    decoded = map_texts(
        F.coalesce("token_ids", F.lit(b"")),
        lambda ids: _get_vocabulary(ranks.value).decode(ids),
        "binary",
    )
    return df.withColumn("decoded", decoded)


def _broadcast_ranks(df: DataFrame, ranks_file: str) -> Broadcast:
    ship_library(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())


class Vocabulary:
    """BPE vocabulary indexed by rank, with an LRU cache of merged pieces."""

    def __init__(self, listing: bytes) -> None:
        entries = (line.split() for line in listing.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        tokens: list[bytes | None] = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())
        self._sizes = np.array([len(token or b"") for token in tokens])
        self._merged = lru_cache(PIECE_CACHE_SIZE)(self._merge)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = flatten_to_bytes(texts)
        starts = find_piece_starts(data, offsets)
        pieces = to_binary_array(data, np.append(starts, len(data))).dictionary_encode()
        merged = pa.array(
            map(self._merged, pieces.dictionary.to_pylist()), pa.large_binary()
        )
        packed, piece_offsets = flatten_to_bytes(merged.take(pieces.indices))
        ids = packed.view(ID_TYPE)
        doc_bounds = piece_offsets[np.searchsorted(starts, offsets)] // ID_TYPE.itemsize
        counts = np.diff(doc_bounds)
        token_offsets = lengths_to_offsets(self._sizes[ids])[:-1] - np.repeat(
            offsets[:-1], counts
        )
        return pa.StructArray.from_arrays(
            [
                counts,
                to_binary_array(ids, doc_bounds),
                to_binary_array(token_offsets.astype(ID_TYPE), doc_bounds),
            ],
            ["n_tokens", "token_ids", "token_offsets"],
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        packed, offsets = flatten_to_bytes(packed_ids)
        tokens = self._tokens.take(packed.view(ID_TYPE))
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        data, token_offsets = flatten_to_bytes(tokens)
        return to_binary_array(data, token_offsets[offsets // ID_TYPE.itemsize])

    def _merge(self, piece: bytes) -> bytes:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merge applies.

        An offset-based linked list and a heap of candidate pairs keep this fast for long pieces.
        """
        get_rank, size = self.ranks.get, len(piece)
        if piece in self.ranks:
            return struct.pack("<I", self.ranks[piece])
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, end, ends[end]))
        ids = [
            self.ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end
        ]
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(1)
def _get_vocabulary(listing: bytes) -> Vocabulary:
    """Build the vocabulary once per Python worker, so its merge cache is reused across tasks."""
    return Vocabulary(listing)
