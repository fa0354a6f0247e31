"""Market-basket analysis. A basket is the set of known parts on one order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.keys import all_keys_known
from starmart.operators.itemsets import (
    Baskets,
    find_frequent_items,
    find_frequent_itemsets,
)
from starmart.plans.star import StarSource, open_star


def build_order_baskets(facts: DataFrame) -> Baskets:
    """Build one basket per order with at least one known part, including returned parts."""
    return Baskets.of(facts.filter(all_keys_known("part_key")), "order_num", "part_key")


def part_pair_affinity(
    spark: SparkSession, source: StarSource, min_orders: int = 3
) -> DataFrame:
    """Return part pairs that co-occur in at least `min_orders` orders, with confidence and lift."""
    baskets = build_order_baskets(open_star(spark, source).sales_facts)
    frequent_parts = find_frequent_items(baskets, min_orders)
    pairs = find_frequent_itemsets(baskets, frequent_parts, min_orders, max_size=2)
    return (
        pairs.selectExpr(
            "items[0] AS part_a", "items[1] AS part_b", "support AS pair_orders"
        )
        .join(
            frequent_parts.selectExpr("item AS part_a", "support AS orders_a"), "part_a"
        )
        .join(
            frequent_parts.selectExpr("item AS part_b", "support AS orders_b"), "part_b"
        )
        .selectExpr(
            "part_a",
            "part_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            "pair_orders / orders_a AS confidence_a_to_b",
            "pair_orders / orders_b AS confidence_b_to_a",
            f"pair_orders * {baskets.count}D / (double(orders_a) * orders_b) AS lift",
        )
    )


def frequent_part_sets(
    spark: SparkSession,
    source: StarSource,
    min_orders: int = 5,
    min_share: float = 0.0005,
    max_size: int = 4,
) -> DataFrame:
    """Find kit candidates: part sets whose support meets both `min_orders` and `min_share`."""
    baskets = build_order_baskets(open_star(spark, source).sales_facts)
    min_support = max(min_orders, math.ceil(baskets.count * Fraction(str(min_share))))
    return find_frequent_itemsets(
        baskets, find_frequent_items(baskets, min_support), min_support, max_size
    ).selectExpr(
        *(f"get(items, {i}) AS part_{i + 1}" for i in range(max_size)),
        "size(items) AS set_size",
        "support AS order_count",
        f"try_divide(support, {baskets.count}) AS support",
    )
