"""The corpus operators as jobs over a folder with `documents.parquet` and `labels.parquet`.

Each job returns a compact report per document, with digests in place of texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bpe import bpe_decode, bpe_encode
from starmart.llm.classifier import fit_quality_model, score_quality
from starmart.llm.language_model import score_documents
from starmart.llm.lines import find_repeated_lines
from starmart.llm.packing import pack_documents
from starmart.llm.passages import find_repeated_passages
from starmart.llm.quality_rules import VERDICT_TYPE, judge_quality
from starmart.llm.sharding import assign_shards
from starmart.llm.simhash import simhash_components
from starmart.sources.extracts import read_parquet

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_parquet(spark, source, "documents").select("doc_id", "text")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of `doc_id` modulo `num_folds` equals `fold`. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its connected component."""
    components = simhash_components(
        read_documents(spark, source), shingle_words=3, radius=3
    )
    return components.select("doc_id", "fingerprint", "component_id")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality classifier with a fifth of the labels held out, then score all documents."""
    docs = read_documents(spark, source)
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        docs, read_parquet(spark, source, "labels").filter(~held_out)
    )
    return score_quality(docs, model, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report the size and location of spans that duplicate earlier 100-byte substrings."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return find_repeated_passages(read_documents(spark, source), min_bytes=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train language models with a seventh of the documents held out, then score all documents."""
    held_out = in_fold(2, 7)
    docs = read_documents(spark, source).withColumn("held_out", held_out)
    return score_documents(docs, is_training=~held_out).drop("text")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result."""
    return judge_quality(read_documents(spark, source)).select(
        "doc_id", *VERDICT_TYPE.names
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    return bpe_decode(
        bpe_encode(read_documents(spark, source), ranks_path), ranks_path
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token training sequences and report each chunk's position."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        read_documents(spark, source), tokenizer_path, capacity=4096, end_id=2
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines within one edit of an earlier line and report the result per document."""
    return find_repeated_lines(read_documents(spark, source), max_edits=1).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
        "text",
    )


def shard_manifest(spark: SparkSession, source: str, num_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by byte size.

    Changing the shard count recomputes the shard boundaries, so `grown_shard` is always null.
    """
    return assign_shards(read_documents(spark, source), num_shards).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
