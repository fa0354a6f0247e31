"""Score documents with a byte context tree and a unigram baseline, both trained on the corpus.

Both models grow with the corpus, so neither is broadcast. Texts are stored in blocks of bounded
size. Each block emits its distinct words and byte n-grams once, which also reduces skew from
frequent terms, and looks up their counts and code lengths through joins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    expand_ranges,
    flatten_to_bytes,
    find_run_starts,
    sliding_value_view,
    iter_text_blocks,
)
from starmart.llm.context_tree import compute_code_lengths
from starmart.llm.corpus import DOC_KEY, Corpus, checkpoint_step

END = b"\n"
PART_BYTES = 2**20
SCORES_SCHEMA = "id bigint, tie bigint, n_words bigint, n_known bigint, log_counts double, n_bytes bigint"


def score_documents(
    docs: DataFrame, is_training: Column, depth: int = 4, block_bytes: int = 2**24
) -> DataFrame:
    """Train on the rows where `is_training` is true, and add scores to all rows.

    Text is ASCII-lowercased and tokenized into words followed by one end token. The context tree
    encodes the words joined by spaces and the end token as a line feed, with `depth` bytes of
    context: `score` is the log10 probability and `bits_per_byte` the code length. `base_score` is
    the log10 probability under a unigram model with add-one smoothing, reported alongside
    `n_tokens`, `n_known` and `train_tokens`.

    Null and empty texts contain only the end token. Duplicate rows each count in training and get
    the same scores. Without training rows, every byte costs eight bits. `block_bytes` limits how
    much text a task holds in memory and does not affect the results.
    """
    corpus = Corpus(docs, is_training=F.coalesce(is_training, F.lit(False)))
    texts = corpus.rows.select(
        *DOC_KEY, "is_training", corpus.text.cast("binary").alias("text")
    )
    blocks = checkpoint_step(
        texts.mapInArrow(
            partial(_iter_normalized_blocks, block_bytes=block_bytes),
            "id bigint, tie bigint, is_training boolean, text binary, block bigint",
        )
    )
    block_terms = checkpoint_step(
        blocks.mapInArrow(
            partial(_count_block_terms, depth=depth),
            "block bigint, word binary, gram bigint, count bigint",
        )
    )
    block_words, block_ngrams = (
        block_terms.filter(F.col(name).isNotNull()) for name in ("word", "gram")
    )
    total_count = F.sum("count").alias("count")
    word_counts = checkpoint_step(
        block_words.groupBy("word").agg(total_count).filter("count > 0")
    )
    ngram_counts = checkpoint_step(block_ngrams.groupBy("gram").agg(total_count))
    block_term_stats = checkpoint_step(
        block_words.select("block", "word").join(word_counts, "word")
    ).unionByName(
        checkpoint_step(
            block_ngrams.select("block", "gram").join(
                compute_code_lengths(ngram_counts, depth), "gram"
            )
        ),
        allowMissingColumns=True,
    )

    def score_block(block: pa.Table, term_stats: pa.Table) -> pa.Table:
        return _score_block(block, term_stats, depth)

    scores = checkpoint_step(
        blocks.groupBy("block")
        .cogroup(block_term_stats.groupBy("block"))
        .applyInArrow(score_block, f"{SCORES_SCHEMA}, bits double")
        .dropDuplicates(DOC_KEY)
    )
    n_end_tokens = blocks.filter("is_training").count()
    n_word_tokens, n_distinct_words = word_counts.agg(
        F.sum("count"), F.count("*")
    ).first()
    n_train_tokens = (n_word_tokens or 0) + n_end_tokens
    log_total = math.log10(n_train_tokens + n_distinct_words + (n_end_tokens > 0) + 1)
    n_tokens = F.col("n_words") + 1
    return corpus.restore(
        corpus.rows.join(scores, DOC_KEY),
        n_tokens=n_tokens,
        n_known=F.col("n_known") + int(n_end_tokens > 0),
        train_tokens=F.lit(n_train_tokens).cast("bigint"),
        base_score=F.col("log_counts")
        + math.log10(n_end_tokens + 1)
        - n_tokens * log_total,
        score=F.col("bits") * -math.log10(2),
        bits_per_byte=F.col("bits") / F.col("n_bytes"),
    )


def _iter_normalized_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    bytes_written = 0
    for batch in iter_text_blocks(batches):
        texts = pa.array(
            [b" ".join(raw.lower().split()) + END for raw in batch["text"].to_pylist()]
        )
        offsets = bytes_written + flatten_to_bytes(texts)[1]
        bytes_written = offsets[-1]
        normalized = batch.drop_columns("text").append_column("text", texts)
        yield normalized.append_column(
            "block", pa.array(first_block_id + offsets[:-1] // block_bytes)
        )


def extract_byte_ngrams(texts: pa.Array, depth: int) -> np.ndarray:
    """Return the n-gram ending at each byte, left-padding each text with end tokens."""
    data, offsets = flatten_to_bytes(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], 7), END[0])
    window_starts = expand_ranges(
        offsets[:-1] + 7 * np.arange(len(texts)), np.diff(offsets)
    )
    return (sliding_value_view(padded, ">i8") & (256 ** (depth + 1) - 1))[window_starts]


def _count_block_terms(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct words and n-grams, with their counts in its training texts."""
    for block_id, block_batches in groupby(
        _iter_block_parts(batches), lambda batch: batch["block"][0]
    ):
        word_counts: Counter[bytes] = Counter()
        ngrams, ngram_counts = np.empty((2, 0), np.int64)
        for batch in block_batches:
            is_training = batch["is_training"].to_numpy(zero_copy_only=False)
            held_out, training = map(batch["text"].filter, (~is_training, is_training))
            word_counts.update(flatten_to_bytes(training)[0].tobytes().split())
            word_counts.update(
                dict.fromkeys(flatten_to_bytes(held_out)[0].tobytes().split(), 0)
            )
            train_ngrams, train_counts = np.unique(
                extract_byte_ngrams(training, depth), return_counts=True
            )
            indices, ngrams = pd.factorize(
                np.hstack([ngrams, train_ngrams, extract_byte_ngrams(held_out, depth)])
            )
            weights = np.hstack([ngram_counts, train_counts])
            ngram_counts = np.bincount(
                indices[: len(weights)], weights, len(ngrams)
            ).astype(np.int64)
        yield pa.record_batch(
            {
                "block": pa.repeat(block_id, len(word_counts) + len(ngrams)),
                "word": pa.array([*word_counts, *[None] * len(ngrams)], pa.binary()),
                "gram": pa.concat_arrays(
                    [pa.nulls(len(word_counts), pa.int64()), pa.array(ngrams)]
                ),
                "count": np.concatenate(
                    [np.fromiter(word_counts.values(), np.int64), ngram_counts]
                ),
            }
        )


def _iter_block_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small record batches split at block boundaries."""
    for batch in iter_text_blocks(batches, PART_BYTES):
        for start, stop in pairwise(
            [*find_run_starts(batch["block"].to_numpy()), len(batch)]
        ):
            yield batch[start:stop]


def _score_block(texts: pa.Table, term_stats: pa.Table, depth: int) -> pa.Table:
    words = term_stats.select(["word", "count"]).drop_null()
    ngrams = term_stats.select(["gram", "bits"]).drop_null()
    log_counts = np.log10(words["count"].to_numpy() + 1)
    get_log_count = dict(
        zip(words["word"].to_numpy(), log_counts.tolist(), strict=True)
    ).get
    ngram_index = pd.Index(ngrams["gram"].to_numpy())
    bits = ngrams["bits"].to_numpy()

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenized = [text.split() for text in batch["text"].to_pylist()]
        known_log_counts = [
            list(filter(None, map(get_log_count, tokens))) for tokens in tokenized
        ]
        offsets = flatten_to_bytes(batch["text"])[1]
        code_lengths = bits[
            ngram_index.get_indexer(extract_byte_ngrams(batch["text"], depth))
        ]
        return pa.record_batch(
            {
                **{name: batch[name] for name in DOC_KEY},
                "n_words": list(map(len, tokenized)),
                "n_known": list(map(len, known_log_counts)),
                "log_counts": pa.array(map(sum, known_log_counts), pa.float64()),
                "n_bytes": np.diff(offsets),
                "bits": np.add.reduceat(code_lengths, offsets[:-1]),
            }
        )

    return pa.Table.from_batches(map(score_batch, iter_text_blocks(texts.to_batches())))
