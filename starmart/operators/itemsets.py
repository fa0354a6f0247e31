"""Exact frequent itemset mining for baskets of any size.

Itemsets are extended one item at a time, in ascending order of item support. Small baskets have a
bounded number of subsets, which are enumerated directly. Large baskets are only probed for
separately generated candidates, so the cost of one huge basket is roughly linear in its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import count_rows
from starmart.operators.frames import union_all
from starmart.operators.ordered import top_per_group
from starmart.session import run_concurrently, materialize, materialize_as_parquet

MAX_SMALL_BASKET_SIZE = 100
ITEMS_PER_TILE = 128
# Spark applies top-N window limits up to this size before the shuffle.
MAX_SKIPPED_BASKETS = 1000


@dataclass(frozen=True)
class Baskets:
    """Distinct (`basket`, `item`) rows and the basket `count`; `size` is null for small baskets."""

    members: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        small: int = MAX_SMALL_BASKET_SIZE,
    ) -> Baskets:
        """Build baskets from `df`, treating those with over `small` distinct items as large."""
        basket_items_df = materialize(
            df.selectExpr(f"{basket_col} AS basket", f"{item_col} AS item").distinct()
        )
        sizes_df = basket_items_df.groupBy("basket").agg(count_rows().alias("size"))
        large_sizes_df, basket_count = run_concurrently(
            df.sparkSession,
            lambda: materialize_as_parquet(sizes_df.filter(f"size > {small}")),
            sizes_df.count,
        )
        return cls(basket_items_df.join(large_sizes_df, "basket", "left"), basket_count)


def find_frequent_items(baskets: Baskets, min_support: int) -> DataFrame:
    """Return each `item` meeting `min_support`, its `support` and large-basket count (`reach`)."""
    item_counts_df = baskets.members.groupBy("item").agg(
        count_rows().alias("support"), F.count("size").alias("reach")
    )
    return materialize_as_parquet(item_counts_df.filter(f"support >= {min_support}"))


def find_frequent_itemsets(
    baskets: Baskets, items_df: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Find all itemsets of 2 to `max_size` items that occur in at least `min_support` baskets.

    Returns sorted `items` and their `support`. `items_df` is the output of `find_frequent_items`.
    """
    if min_support < 1 or max_size < 2:
        raise ValueError("min_support must be at least 1, and max_size at least 2")
    basket_items_df = baskets.members.join(items_df, "item")
    item_lists_df = (
        basket_items_df.filter("size IS NULL")
        .groupBy("basket")
        .agg(F.expr("sort_array(collect_list(struct(support, item, reach))) AS rest"))
        .selectExpr("rest", "CAST(NULL AS BIGINT) AS reach")
    )
    small_baskets_df, large_baskets_df = run_concurrently(
        basket_items_df.sparkSession,
        lambda: materialize(item_lists_df.filter("size(rest) > 1")),
        lambda: materialize_as_parquet(basket_items_df.filter("size IS NOT NULL")),
    )

    levels: list[DataFrame] = []
    prefixes_df = _extend_itemsets(small_baskets_df, [], "item_1")
    for size in range(2, max_size + 1):
        item_cols = _item_columns(size)
        prefixes_df = _extend_itemsets(prefixes_df, item_cols[:-1], item_cols[-1])
        if levels:
            large_candidates_df = _generate_candidate_itemsets(
                levels[-1], levels[0], item_cols, min_support
            )
        else:
            large_candidates_df = _generate_candidate_pairs(
                large_baskets_df, min_support
            )
        levels.append(
            materialize_as_parquet(
                _filter_by_support(
                    prefixes_df,
                    large_candidates_df,
                    large_baskets_df,
                    item_cols,
                    min_support,
                )
            )
        )
        prefixes_df = prefixes_df.join(levels[-1], item_cols, "left_semi")
    return union_all(
        level_df.select(
            F.sort_array(F.array(*_item_columns(size))).alias("items"), "support"
        )
        for size, level_df in enumerate(levels, 2)
    )


def _item_columns(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


def _extend_itemsets(
    prefixes_df: DataFrame, item_cols: list[str], new_item_col: str
) -> DataFrame:
    """Extend each small-basket itemset with each of the more frequent items in `rest`."""
    return prefixes_df.selectExpr("*", "posexplode(rest) AS (at, next)").selectExpr(
        *item_cols,
        f"next.item AS {new_item_col}",
        "least(reach, next.reach) AS reach",
        "slice(rest, at + 2, size(rest)) AS rest",
    )


def _generate_candidate_pairs(
    large_baskets_df: DataFrame, min_support: int
) -> DataFrame:
    """Generate a superset of the pairs that are frequent in large baskets alone.

    The smallest basket containing such a pair cannot be among either item's `min_support - 1`
    largest baskets, so those can be skipped. The rest are self-joined in tiles to spread the work
    across tasks.
    """
    eligible_df = large_baskets_df.filter(f"reach >= {min_support}")
    num_skipped = min(min_support - 1, MAX_SKIPPED_BASKETS)
    largest_df = top_per_group(
        eligible_df, ["item"], [F.desc("size"), "basket"], num_skipped
    )
    remaining_df = eligible_df.join(largest_df, ["basket", "item"], "left_anti")
    last_tile = f"(size - 1) div {ITEMS_PER_TILE}"
    left_df = remaining_df.selectExpr(
        "basket",
        f"pmod(xxhash64(item), {last_tile} + 1) AS tile",
        "struct(support, item) AS a",
    )
    right_df = remaining_df.selectExpr(
        "basket",
        f"explode(sequence(0, {last_tile})) AS tile",
        "struct(support, item) AS b",
    )
    pairs_df = left_df.join(right_df.hint("merge"), ["basket", "tile"]).filter("a < b")
    return pairs_df.selectExpr("a.item AS item_1", "b.item AS item_2")


def _generate_candidate_itemsets(
    itemsets_df: DataFrame, pairs_df: DataFrame, item_cols: list[str], min_support: int
) -> DataFrame:
    """Generate a superset of the next-size itemsets that are frequent in large baskets alone."""
    support_filter = f"in_large >= {min_support}"
    extensions_df = pairs_df.filter(support_filter).selectExpr(
        f"item_1 AS {item_cols[-2]}", f"item_2 AS {item_cols[-1]}"
    )
    return (
        itemsets_df.filter(support_filter)
        .join(extensions_df, item_cols[-2])
        .select(*item_cols)
    )


def _filter_by_support(
    small_subsets_df: DataFrame,
    large_candidates_df: DataFrame,
    large_baskets_df: DataFrame,
    item_cols: list[str],
    min_support: int,
) -> DataFrame:
    """Return the small-basket subsets and large-basket candidates that meet `min_support`."""
    occurrences_df = small_subsets_df.selectExpr(
        *item_cols, "1 AS in_small", "reach"
    ).unionByName(
        large_candidates_df.selectExpr(
            *item_cols, "0 AS in_small", f"{min_support} AS reach"
        )
    )
    candidates_df = (
        occurrences_df.groupBy(*item_cols)
        .agg(F.sum("in_small").alias("in_small"), F.max("reach").alias("reach"))
        .filter(f"in_small + reach >= {min_support}")
    )
    rarest_col, *other_cols = item_cols
    probes_df = candidates_df.join(
        large_baskets_df.selectExpr("basket", f"item AS {rarest_col}"),
        rarest_col,
        "left",
    )
    for name in other_cols:
        membership_df = large_baskets_df.selectExpr(
            "basket", f"item AS {name}", f"true AS has_{name}"
        )
        probes_df = probes_df.join(membership_df, ["basket", name], "left")
    return (
        probes_df.groupBy(*item_cols, "in_small")
        .agg(
            count_rows(" AND ".join(f"has_{name}" for name in other_cols)).alias(
                "in_large"
            )
        )
        .selectExpr(*item_cols, "in_large", "in_small + in_large AS support")
        .filter(f"support >= {min_support}")
    )
