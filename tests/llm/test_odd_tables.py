"""Edge cases shared by all operators: empty tables, invalid UTF-8 and column name collisions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.llm.bpe import bpe_encode
from starmart.llm.classifier import fit_quality_model, score_quality
from starmart.llm.fingerprints import compare_versions
from starmart.llm.jobs import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from starmart.llm.language_model import score_documents
from starmart.llm.lines import find_repeated_lines
from starmart.llm.packing import pack_documents
from starmart.llm.passages import find_repeated_passages
from starmart.llm.quality_rules import judge_quality
from starmart.llm.sharding import assign_shards
from starmart.llm.simhash import simhash_components
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)


def classify(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    return score_quality(docs, fit_quality_model(docs, labels))


# Each operator is keyed by the name of one of its output columns.
OPERATORS = {
    "component_id": simhash_components,
    "predicted": classify,
    "kept_bytes": find_repeated_passages,
    "base_score": lambda docs: score_documents(docs, F.lit(True)),
    "kept": judge_quality,
    "token_ids": lambda docs: bpe_encode(docs, resolve_tokenizer_path(BYTE_RANKS_FILE)),
    "fingerprint": lambda docs: compare_versions(docs, change=F.upper("text")),
    "n_lines": find_repeated_lines,
    "shard": lambda docs: assign_shards(docs, shards=2),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(spark, result):
    assert OPERATORS[result](create_docs_df(spark, [])).select(result).collect() == []


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_extra_columns_and_overwrites_existing_output_column(spark, result):
    # The last text is deliberately corrupted: it is not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 3L, CAST(X'61FF20C3' AS STRING)")
    base_df = create_docs_df(
        spark, [(1, generate_text(1, 40)), (2, generate_text(1, 40)), (None, None)]
    ).union(invalid_utf8_df)
    docs = with_conflicting_columns(base_df).select(
        "*", F.lit("stale").alias(result.upper())
    )
    actual = OPERATORS[result](docs).drop("text").collect()
    assert [list(row[1 : len(CONFLICTING_COLUMNS) + 1]) for row in actual] == [
        CONFLICTING_COLUMNS
    ] * 4
    assert not any("stale" in tuple(row) for row in actual)


def test_packing_ignores_extra_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(create_docs_df(spark, [(1, None)])).withColumn(
        "start", F.lit("stale")
    )
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    assert pack_documents(docs, tokenizer_path).collect() == [
        (1, 0, 1, b"\2\0\0\0", 1, 0, 0)
    ]
    assert pack_documents(create_docs_df(spark, []), tokenizer_path).collect() == []
