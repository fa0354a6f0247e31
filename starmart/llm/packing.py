"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Documents are split into pieces no longer than one sequence, and the pieces are hash-partitioned
into pools of bounded size, regardless of source. Each pool is bin-packed into windows of nearly
equal length. Token ids are shuffled once, and for distinct rows the result does not depend on
the input partitioning.
"""

from __future__ import annotations

import heapq
import math
import struct
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.arrays import (
    to_binary_array,
    expand_ranges,
    flatten_to_bytes,
    lengths_to_offsets,
    find_run_starts,
    iter_text_blocks,
    rebatch_by_key,
)
from starmart.llm.corpus import DOC_KEY, Corpus

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 2**19
BLOCK_BYTES = 2**22
# Cased ASCII and Latin-1 letters, which are unchanged by Unicode normalization.
LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
LATIN1_WORD_PATTERN = f"^(?P<letters>[{LATIN1_LETTERS}]+)(?P<rest>(?:[[:punct:]].*)?)$"
WINDOW_BITS = 32
PARTS = "array<struct<skipped: bigint, length: bigint, window: bigint, offset: bigint>>"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    max_padding: float = 0.02,
    pool_pieces: int = 2048,
) -> DataFrame:
    """Return one row per document piece, with its `sequence_id` and `offset` in that sequence.

    Each document is encoded using a `tokenizers` JSON file and terminated with `end_id`. Each row
    has `doc_id`, `start`, `length`, the document's `doc_tokens`, and `token_ids` as little-endian
    unsigned 32-bit integers. Other input columns are dropped.

    A document is split only if it exceeds `capacity` or its pool's padding would otherwise exceed
    `max_padding`. Every row is packed: null or empty text yields just `end_id`, null ids stay
    null, and duplicate rows are packed separately.
    """
    corpus = Corpus(docs)
    definition = corpus.spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    max_pieces = corpus.rows.agg(
        F.sum(1 + F.octet_length(corpus.text) / capacity)
    ).first()[0]
    num_pools = math.ceil((max_pieces or 1) / pool_pieces)
    pieces_df = corpus.rows.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(*DOC_KEY).alias("lot"),
        F.make_valid_utf8(corpus.text).alias("text"),
    ).mapInArrow(
        partial(_pieces, definition=definition, capacity=capacity, end_id=end_id),
        "lot bigint, doc_id bigint, start bigint, doc_tokens bigint, token_ids binary",
    )

    def plan_pools(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        records = (
            pa.record_batch(list(batch), names=["pool", "length"]) for batch in batches
        )
        for batch in rebatch_by_key(records, "pool"):
            pool_starts = find_run_starts(batch["pool"].to_numpy())
            for lengths in np.split(batch["length"].to_numpy(), pool_starts[1:]):
                yield plan_pool_packing(lengths, capacity, max_padding)

    # Send only the lengths to Python; the token ids stay in the JVM and are sliced there.
    width = ID_TYPE.itemsize
    plan_udf = F.arrow_udf(plan_pools, PARTS).asNondeterministic()
    return (
        pieces_df.withColumn(
            "pool", F.pmod(F.xxhash64("lot", "start"), F.lit(num_pools))
        )
        .repartition("pool")
        .sortWithinPartitions("pool", "lot", "start")
        .withColumn("parts", plan_udf("pool", F.expr(f"length(token_ids) DIV {width}")))
        .select("*", F.inline("parts"))
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "doc_tokens",
            f"substring(token_ids, int(skipped * {width} + 1), int(length * {width})) AS token_ids",
            "length",
            f"shiftleft(pool, {WINDOW_BITS}) + window AS sequence_id",
            "offset",
        )
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id`, `n_tokens` and `token_ids`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    ids = F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)")
    padded = F.rpad(
        ids, capacity * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    num_tokens = F.sum("length")
    return pieces_df.groupBy("sequence_id").agg(
        num_tokens.alias("n_tokens"),
        F.when(F.bit_count(num_tokens) == 1, ids).otherwise(padded).alias("token_ids"),
    )


class TextEncoder:
    """Encodes texts as packed token ids, with per-word caching if the tokenizer supports it.

    Caching requires a tokenizer that drops whitespace, lowercases and splits words at punctuation,
    which is checked with a probe string. Runs of plain letters are then passed directly to the
    tokenizer's model. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in LATIN1_LETTERS
        }
        self._cached_letters = lru_cache(WORD_CACHE_SIZE)(self._letter_ids)
        self._cached_others = lru_cache(WORD_CACHE_SIZE // 8)(self._ids)
        probe = pa.array([f" One,\ttwo  3\r\nit's\x0b\x0c{LATIN1_LETTERS}... end "])
        self._is_wordwise = self._by_word(probe) == _map_distinct(probe, self._ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            self._by_word(texts)
            if self._is_wordwise
            else _map_distinct(texts, self._ids)
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        letters, suffixes = pc.extract_regex(
            words.dictionary, LATIN1_WORD_PATTERN
        ).flatten()
        ids = pc.binary_join_element_wise(
            _map_distinct(pc.utf8_lower(letters).fill_null(""), self._cached_letters),
            _map_distinct(pc.coalesce(suffixes, words.dictionary), self._cached_others),
            b"",
        )
        data, offsets = flatten_to_bytes(ids.take(words.indices))
        return to_binary_array(data, offsets[word_lists.offsets.to_numpy()])

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _letter_ids(self, letters: str) -> bytes:
        ids = [token.id for token in self._merge(letters.translate(self._spelling))]
        return struct.pack(f"<{len(ids)}I", *ids)


def _map_distinct(strings: pa.Array, convert: Callable[[str], bytes]) -> pa.Array:
    encoded = strings.dictionary_encode()
    converted = list(map(convert, encoded.dictionary.to_numpy(zero_copy_only=False)))
    return pa.array(converted, pa.binary()).take(encoded.indices)


@lru_cache(1)
def _get_encoder(definition: str) -> TextEncoder:
    """Return the Python worker's shared encoder, so its cache is reused across tasks."""
    return TextEncoder(definition)


def _pieces(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split documents, salting `lot` to spread duplicate rows across pools."""
    encoder = _get_encoder(definition.value)
    end_token = np.array(end_id, ID_TYPE).tobytes()
    hash_counts: Counter[int] = Counter()
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        salted_hashes = []
        for doc_hash in block["lot"].to_pylist():
            salted_hashes.append(doc_hash ^ hash_counts[doc_hash])
            hash_counts[doc_hash] += 1
        ids = pc.binary_join_element_wise(encoder.encode(block["text"]), end_token, b"")
        data, offsets = flatten_to_bytes(ids)
        token_counts = np.diff(offsets) // ID_TYPE.itemsize
        rows, starts, lengths = _split_into_chunks(token_counts, capacity)
        yield pa.record_batch(
            {
                "lot": np.array(salted_hashes)[rows],
                "doc_id": block["doc_id"].take(rows),
                "start": starts,
                "doc_tokens": token_counts[rows],
                "token_ids": to_binary_array(
                    data.view(ID_TYPE), lengths_to_offsets(lengths)
                ),
            }
        )


def _split_into_chunks(
    lengths: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items every `limit` tokens and return each chunk's item index, start and length."""
    chunk_counts = -(-lengths // limit)
    item_indices = np.repeat(np.arange(len(lengths)), chunk_counts)
    starts = expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * limit
    return item_indices, starts, np.minimum(lengths[item_indices] - starts, limit)


def plan_pool_packing(
    piece_lengths: np.ndarray, capacity: int, max_padding: float
) -> pa.Array:
    """Return each piece's window placements as `PARTS`. Most pieces have a single part."""
    max_windows = math.ceil(piece_lengths.sum() / (capacity * (1 - max_padding)))
    limit = capacity
    items, starts, lengths = _split_into_chunks(piece_lengths, limit)
    while (windows := pack_windows(lengths.tolist(), capacity, max_windows)) is None:
        limit = (limit + 1) // 2
        items, starts, lengths = _split_into_chunks(piece_lengths, limit)
    window_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for window_id, members in enumerate(windows):
        window_ids[members], offsets[members] = (
            window_id,
            lengths_to_offsets(lengths[members])[:-1],
        )
    parts = pa.StructArray.from_arrays(
        [starts, lengths, window_ids, offsets],
        ["skipped", "length", "window", "offset"],
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(items)).astype(np.int32), parts
    )


def pack_windows(
    lengths: Sequence[int], capacity: int, most: int
) -> list[list[int]] | None:
    """Bin-pack items into windows of `capacity`, or return None if more than `most` are needed.

    Starts from the lower bound on the window count and adds a window after each overflow.
    """
    full_windows = [[item] for item, length in enumerate(lengths) if length == capacity]
    remaining = [
        (length, item) for item, length in enumerate(lengths) if length < capacity
    ]
    min_windows = math.ceil(sum(length for length, _ in remaining) / capacity)
    for num_windows in range(min_windows, most - len(full_windows) + 1):
        windows = multiway_differencing(remaining, num_windows)
        if all(load <= capacity for load, _ in windows):
            return full_windows + [items for _, items in windows]
    return None


def multiway_differencing(
    items: Sequence[tuple[int, int]], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition (length, item) pairs into at most `num_windows` balanced (load, items) windows.

    Each item starts as its own partial partition. The two partitions with the largest difference
    between maximum and minimum load are merged, pairing the heaviest windows with the lightest,
    until one remains. A partition stores only its non-empty windows, in descending order of load.
    """
    heap = [(-length, item, [(length, [item])]) for length, item in items]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        left_unpaired = num_windows - len(right)
        right_unpaired = num_windows - len(left)
        pairs = zip(left[left_unpaired:], reversed(right[right_unpaired:]), strict=True)
        merged = left[:left_unpaired] + right[:right_unpaired]
        merged += [(a[0] + b[0], a[1] + b[1]) for a, b in pairs]
        merged.sort(key=itemgetter(0), reverse=True)
        min_load = merged[-1][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[0][0], tiebreaker, merged))
    return heap[0][2] if heap else []
