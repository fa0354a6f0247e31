"""Tests that distributed operators run across many tasks match brute-force Python results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import pytest

from starmart.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from starmart.operators.constraints import deduplicate_by_key, find_duplicate_keys
from starmart.operators.itemsets import (
    Baskets,
    find_frequent_items,
    find_frequent_itemsets,
)
from starmart.operators.ordered import (
    SLICE_COLUMN,
    add_quantile_scores,
    add_window_columns,
    assign_range_slices,
)
from starmart.operators.snapshots import sum_on_calendar
from starmart.operators.star import date_role, lookup, star_query
from starmart.plans.star import open_star
from tests.support import assert_rows, query, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_window_columns_handle_skewed_key_across_slices(spark):
    rng = random.Random(1)
    rows = sorted(
        (rng.choice([0, 5, 5, 5, 9, position]), position, rng.choice([None, 1, 2]))
        for position in range(300)
    )
    sliced_df = assign_range_slices(
        spark.createDataFrame(rows, "k int, at int, v int"), ["k", "at"]
    )
    assert sliced_df.filter("k = 5").select(SLICE_COLUMN).distinct().count() > 2

    windowed_df = add_window_columns(
        sliced_df.filter("at NOT BETWEEN 100 AND 220"),
        ["k"],
        ["at"],
        running={"sum": "at"},
        previous={"before": "v"},
        following={"after": "v"},
    )
    expected = []
    for _, group_iter in groupby(
        (row for row in rows if not 100 <= row[1] <= 220), lambda row: row[0]
    ):
        group = list(group_iter)
        values = [None, *(v for _, _, v in group), None]
        for i, row in enumerate(group):
            expected.append(
                (*row, sum(r[1] for r in group[: i + 1]), values[i], values[i + 2])
            )
    assert_rows(windowed_df.drop(SLICE_COLUMN), expected)


def test_tied_values_get_same_quantile_score(spark):
    values = [0] * 40 + [7] * 25 + list(range(-10, 30))
    df = spark.createDataFrame([(value,) for value in values], "value int")
    scored_df = add_quantile_scores(df, {"high": "value", "low": "-value"}, levels=5)

    def compute_score(value: int, sign: int) -> int:
        return 1 + 5 * sum(sign * other < sign * value for other in values) // len(
            values
        )

    assert_rows(
        scored_df,
        [
            (value, compute_score(value, 1), compute_score(value, -1))
            for value in values
        ],
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    nodes = random.Random(3).sample(range(2**40), 700)
    chain = nodes[:400]
    hub = nodes[400:690]
    cycle = nodes[690:697]
    pair = nodes[697:699]
    edges = [
        *pairwise(chain),
        *((max(hub), node) for node in hub),
        *pairwise(cycle * 2),
    ]
    edges += [tuple(pair), tuple(reversed(pair)), (nodes[-1], nodes[-1])]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected_components = map(sorted, (chain, hub, cycle, pair))
    assert_rows(
        components_df,
        [(node, root) for root, *others in expected_components for node in others],
    )


def test_shared_key_produces_one_edge_per_node(spark):
    df = spark.range(100).selectExpr("id", "IF(id < 90, 0, id) AS shared")
    assert_rows(
        build_edges_by_shared_key(df, "id", ["shared"]),
        [(node, 0) for node in range(1, 90)],
    )


@pytest.mark.parametrize(("min_support", "max_size"), [(1, 2), (3, 4)])
def test_frequent_itemsets_do_not_truncate_large_baskets(spark, min_support, max_size):
    rng = random.Random(4)
    raw_baskets = [rng.sample(range(14), rng.randint(1, 5)) for _ in range(80)]
    raw_baskets += [rng.sample(range(30), size) for size in (16, 17, 17, 18, 20)]
    raw_baskets.append(list(range(30)))
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(raw_baskets)
        for item in basket
    ]
    baskets = Baskets.of(
        spark.createDataFrame(rows * 2, "b bigint, i bigint"), "b", "i", small=16
    )
    itemsets_df = find_frequent_itemsets(
        baskets, find_frequent_items(baskets, min_support), min_support, max_size
    )

    support_counts = Counter(
        items
        for basket in raw_baskets
        for size in range(2, max_size + 1)
        for items in combinations(sorted(basket), size)
    )
    assert baskets.count == len(raw_baskets)
    assert_rows(
        itemsets_df,
        [(list(items), n) for items, n in support_counts.items() if n >= min_support],
    )


def test_finds_pairs_shared_only_by_large_baskets_across_tiles(spark):
    unique_items_df = spark.range(100, 1300).selectExpr("id % 3 AS b", "id AS i")
    shared_items_df = spark.range(30).selectExpr(
        "explode(array(0L, 1L, 2L)) AS b", "id AS i"
    )
    baskets = Baskets.of(unique_items_df.union(shared_items_df), "b", "i")
    itemsets_df = find_frequent_itemsets(baskets, find_frequent_items(baskets, 3), 3, 2)
    assert_rows(itemsets_df, [(list(pair), 3) for pair in combinations(range(30), 2)])


def test_two_huge_baskets_are_not_expanded_into_pairs(spark):
    huge_baskets_df = spark.range(50_000).selectExpr(
        "explode(array(-1L, -2L)) AS b", "id AS i"
    )
    two_item_baskets_df = spark.range(50_000).selectExpr("id div 2 AS b", "id AS i")
    baskets = Baskets.of(huge_baskets_df.union(two_item_baskets_df), "b", "i")
    itemsets_df = find_frequent_itemsets(baskets, find_frequent_items(baskets, 3), 3, 2)
    assert_rows(itemsets_df, [([item, item + 1], 3) for item in range(0, 50_000, 2)])


def test_deduplicate_by_key_accounts_for_all_duplicates(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (2, "b"),
        (2, None),
        (2, None),
        (None, "x"),
        (None, "y"),
    ]
    df = spark.createDataFrame(rows, "k int, v string")
    deduplicated_df, superseded_df = deduplicate_by_key(df, ["k"], ["v"])
    assert_rows(deduplicated_df, [(1, "a"), (2, "b"), (None, "y")])
    assert_rows(superseded_df, [(2, "a", 1), (2, "b", 1), (2, None, 2), (None, "x", 1)])
    assert_rows(find_duplicate_keys(df, ["k"]), [(2, 5, 3), (None, 2, 2)])


def test_star_query_joins_multiple_dimensions_and_date_roles(spark, messy):
    star = open_star(spark, messy)
    lookups = [
        lookup("customer_key", star.customers_dim, "nation"),
        lookup("part_key", star.parts_dim, maker="manufacturer"),
        date_role("order_date_key", star.date_dim, ordered="year"),
        date_role("ship_date_key", star.date_dim, shipped="quarter"),
    ]
    group_cols = ["nation", "maker", "ordered", "shipped", "is_returned"]
    expected_sql = """
        SELECT nation, manufacturer, year(order_date), quarter(ship_date), is_returned,
               count(*), coalesce(sum(gross_sales), 0)
        FROM described_sales GROUP BY ALL"""
    result_df = star_query(
        star.sales_facts, lookups, group_cols, ["gross_sales"], count_as="lines"
    )
    assert_rows(collect_rows(result_df), query(messy, expected_sql, "described_sales"))


def test_sum_on_calendar_zero_fills_only_empty_periods(spark):
    calendar_df = spark.createDataFrame([(day,) for day in range(1, 7)], "key bigint")
    rows = [(1, 7, 2)] * 50
    rows += [(2, -1, 5), (2, -1, -5), (3, 7, None), (4, -1, 3), (4, 8, 1), (9, 7, 1)]
    sales_df = spark.createDataFrame(rows, "day bigint, member bigint, amount int")
    assert_rows(
        sum_on_calendar(
            sales_df, calendar_df, "day", ["member"], ["amount"]
        ).selectExpr("day", "member", "int(amount)"),
        [
            (1, 7, 100),
            (2, -1, 0),
            (3, 7, 0),
            (4, -1, 3),
            (4, 8, 1),
            (5, -1, 0),
            (6, -1, 0),
        ],
    )
