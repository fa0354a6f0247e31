from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.corpus import checkpoint_step
from tests.llm.samples import (
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def test_each_stage_removes_expected_content(spark, tmp_path):
    original = generate_text(1, 400)
    unique_text = generate_text(2, 80)
    passage = generate_text(3, 60, line_words=100)
    texts = {
        1: original,
        2: "buy now " * 100,
        3: f"{unique_text}\n{original.splitlines()[0]}!",
        4: original.replace(" ", "  "),
        5: f"{generate_text(5, 30)} <{passage}> {generate_text(6, 30)}",
        6: f"{generate_text(7, 30)} [{passage}] {generate_text(8, 30)}",
        7: original,
    }
    docs = create_docs_df(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected_ids_by_stage = [
        {1, 3, 4, 5, 6, 7},
        {1, 3, 4, 5, 6},
        {1, 3, 5, 6},
        {1, 3, 5, 6},
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = checkpoint_step(stage(spark, docs, str(tmp_path)))
        assert {row.doc_id for row in docs.collect()} == expected_ids
    expected_texts = {
        1: original,
        3: unique_text,
        5: texts[5],
        6: texts[6].replace(passage, ""),
    }
    assert_rows(
        docs, [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    )
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)),
        corpus_pipeline.packing(spark, docs, ""),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    docs = with_conflicting_columns(
        create_docs_df(spark, make_edge_case_rows())
    ).selectExpr("*", "CAST(NULL AS STRING) AS lang", "CAST(NULL AS INT) AS n_chars")
    result = stage(spark, docs, "")
    assert 3 in {row.doc_id for row in result.collect()}
    assert name == "packing" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), "").collect() == []
