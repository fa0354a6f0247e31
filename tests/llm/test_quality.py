from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.classifier import (
    MIN_VARIANCE,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from starmart.llm.jobs import quality_scores
from starmart.llm.quality_rules import (
    QualityRules,
    drop_low_quality,
    judge_quality,
    verdicts,
)
from tests.llm.samples import (
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import assert_rows, get_data_folder, collect_rows


def generate_noise(seed, size):
    return "".join(random.Random(seed).choices(string.printable[:95], k=size))


def reference_base_features(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_counts_match_brute_force(spark):
    rows = [*make_edge_case_rows(), (20, "a <b> | #c\n \nx\n \na <b> | #c\nx\r")]
    result = judge_quality(create_docs_df(spark, rows))
    assert_rows(
        result.select(result.columns[:8]),
        [(*row, *reference_base_features(row[1])) for row in rows],
    )


@pytest.mark.parametrize("words", [10, 15, 40, 150, 600, 5_000, 200_000])
def test_prose_of_varying_length_passes_quality_rules(words):
    assert verdicts(pa.array([generate_text(words, words).encode()]), QualityRules())[
        0
    ]["kept"].as_py()


@pytest.mark.parametrize(
    ("reason", "text"),
    {
        "too_few_words": "only a few words",
        "repeated_words": generate_text(1, 30) + " " + generate_text(1, 30),
        "repetitive": " ".join(f"{'=' * 60}{number}" for number in range(200)),
        "incompressible": generate_noise(1, 5000),
        "odd_chunks": "".join(
            generate_noise(seed, 1024) + "z" * 1024 for seed in range(4)
        ),
    }.items(),
    ids=lambda value: value[:14],
)
def test_each_rule_rejects_with_expected_reason(reason, text):
    result = verdicts(pa.array([text.encode()]), QualityRules())[0].as_py()
    assert (result["reason"], result["kept"]) == (reason, False)


def test_drops_low_quality_rows(spark):
    valid_rows = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (None, generate_text(2, 80)),
    ]
    assert_rows(
        drop_low_quality(
            create_docs_df(
                spark, [*valid_rows, (2, None), (3, generate_noise(1, 4000))]
            )
        ),
        valid_rows,
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_scores_match_regularized_gaussian_posterior(spark):
    texts = [
        generate_text(doc_id, 30 + doc_id) + " #" * (doc_id % 3 == 0) * (doc_id % 2)
        for doc_id in range(90)
    ]
    labels = np.array([int(doc_id % 3 > 0) for doc_id in range(90)])
    label_rows = [
        *enumerate(labels.tolist()),
        (1, 1),
        (2, None),
        (None, 0),
        (4, 7),
        (999, 0),
    ]
    docs = create_docs_df(spark, enumerate(texts))
    model = fit_quality_model(
        docs, create_labels_df(spark, label_rows), pooling=0.3, shrinkage=0.2
    )

    features = extract_text_features(pa.array([text.encode() for text in texts]))
    features_by_class = [features[labels == label] for label in (0, 1)]
    priors = [31 / 92, 61 / 92]
    class_covs = [np.cov(samples.T, bias=True) for samples in features_by_class]
    pooled_cov = priors[0] * class_covs[0] + priors[1] * class_covs[1]
    densities = []
    for samples, class_cov, prior in zip(features_by_class, class_covs, priors):
        shrinkage = 11 / 41 if len(samples) == 30 else 0.2
        shrunk_cov = (1 - shrinkage) * (0.7 * class_cov + 0.3 * pooled_cov)
        shrunk_cov += np.diag(shrinkage * features.var(axis=0) + MIN_VARIANCE)
        centred = features - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [row[2] for row in sorted(collect_rows(score_quality(docs, model)))]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(3, 0), (11, 0)], 1 / 4)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = create_docs_df(spark, make_edge_case_rows())
    scored = collect_rows(
        score_quality(docs, fit_quality_model(docs, create_labels_df(spark, labels)))
    )
    expected = (pytest.approx(score, abs=1e-6), int(score >= 0.3))
    assert [row[2:] for row in scored] == [expected] * len(make_edge_case_rows())


def test_held_out_accuracy(spark):
    source = get_data_folder("sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    held_out = quality_scores(spark, source).filter("held_out").join(labels, "doc_id")
    positive_rates = dict(collect_rows(held_out.groupBy("quality").avg("predicted")))
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.1
