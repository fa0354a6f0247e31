"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve their input columns. Nulls, duplicate rows and extra columns follow the rules
in `starmart.llm`, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import checkpoint_step
from starmart.llm.jobs import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from starmart.llm.lines import remove_repeated_lines
from starmart.llm.packing import pack_documents
from starmart.llm.passages import remove_repeated_passages
from starmart.llm.quality_rules import drop_low_quality
from starmart.llm.simhash import drop_near_duplicates
from starmart.sources.extracts import read_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents, including null and empty ones."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line; drop documents left with no words."""
    return remove_repeated_lines(docs, max_edits=1)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the earliest row in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier; drop documents left with no words."""
    return remove_repeated_passages(docs, min_bytes=100)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into 4,096-token sequences."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), capacity=4096, end_id=2
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("suffix_array_dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet`, storing each result as Parquet for the next."""
    docs = read_parquet(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs
