from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm.sharding import assign_shards, write_shards
from tests.llm.samples import create_docs_df, make_edge_case_rows, generate_text
from tests.support import assert_rows


def group_by_shard(sharded):
    shards = defaultdict(list)
    for row in sharded.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_balances_shard_sizes_and_splits_only_skewed_groups(spark, like_a_cluster):
    texts = [
        generate_text(doc_id // 2, 20 + doc_id // 2 % 50, 9) for doc_id in range(1600)
    ] + [generate_text(0, 45)] * 800
    shards = group_by_shard(
        assign_shards(create_docs_df(spark, enumerate(texts)), shards=5)
    )
    shard_sizes = [sum(row.size for row in shards[shard]) for shard in range(5)]
    assert shard_sizes == pytest.approx(
        [sum(len(text.encode()) + 1 for text in texts) / 5] * 5, rel=0.01
    )
    shards_per_text = Counter(
        text for rows in shards.values() for text in {row.text for row in rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [texts[-1]]


def test_splits_grid_along_widest_dimension_until_target_size(spark, tmp_path):
    grid = spark.range(64).selectExpr(
        "id AS doc_id",
        "format_string('%09d', id) AS text",
        "id % 8 AS x",
        "id DIV 8 * 100 AS y",
    )
    sharded = assign_shards(grid, target_bytes=160, dimensions=[F.col("x"), F.col("y")])
    write_shards(sharded, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    quadrants = {
        shard: {(row.x // 4, row.y // 400) for row in rows}
        for shard, rows in group_by_shard(stored).items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}
    assert len(stored.inputFiles()) == 4


def test_assigns_shard_and_slot_to_every_edge_case_row(spark):
    shards = group_by_shard(
        assign_shards(create_docs_df(spark, make_edge_case_rows()), shards=4)
    )
    assert shards.keys() <= set(range(4))
    assert_rows(
        [row[:3] for rows in shards.values() for row in rows],
        [
            (doc_id, text, len((text or "").encode()) + 1)
            for doc_id, text in make_edge_case_rows()
        ],
    )
