"""Recommend parts using cluster-based collaborative filtering.

Customers are clustered on their full purchase histories, and all parts bought within a cluster are
ranked. Each customer gets the top-ranked parts they have not yet purchased. All purchases are used,
but the cost scales with the number of purchases rather than with pairs of customers or parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import year_from_key, all_keys_known
from starmart.functions.measures import count_rows
from starmart.operators.frames import prepare_for_skew_join
from starmart.operators.ordered import (
    add_window_columns,
    assign_range_slices,
    top_per_group,
)
from starmart.plans.star import StarSource, get_attributable_facts, open_star
from starmart.session import materialize

# Cluster of all customers, used as a fallback when a customer's own cluster has too few candidates.
GLOBAL_CLUSTER = -1
# Shrink a cluster's purchase rates towards the global rates, as if it had this many more members.
SHRINKAGE = 10
RANKS_PER_BLOCK = 1000

PURCHASE_KEY = ["customer_key", "part_key"]


def recommend_parts(facts: DataFrame, top: int, num_iterations: int = 2) -> DataFrame:
    """For each customer in `facts`, return the `top` parts that only other customers ordered.

    The score is the smoothed share of the customer's cluster that bought the part. If the cluster
    has too few candidates, the most popular parts overall fill the list, with a score of 0.
    """
    purchases = materialize(
        facts.groupBy(*PURCHASE_KEY).agg(count_rows().alias("lines"))
    )
    num_customers = purchases.select("customer_key").distinct().count()
    part_popularity = materialize(
        purchases.groupBy("part_key").agg((count_rows() / num_customers).alias("reach"))
    )
    customer_clusters = _cluster_customers(
        purchases.join(part_popularity, "part_key"), num_iterations
    )
    rankings = _rank_parts_by_cluster(purchases, customer_clusters, part_popularity)

    cluster_recs = materialize(
        _select_top_unpurchased(
            _select_candidate_parts(customer_clusters, rankings, top), purchases, top
        )
    )
    fallback_customers = customer_clusters.join(
        cluster_recs.filter(f"position = {top}"), "customer_key", "left_anti"
    )
    fallback_candidates = _select_candidate_parts(
        fallback_customers.withColumn("taste", F.lit(GLOBAL_CLUSTER)), rankings, top
    )
    candidates = cluster_recs.drop("position").unionByName(
        fallback_candidates.join(cluster_recs, PURCHASE_KEY, "left_anti")
    )
    recommendations = _select_top_unpurchased(candidates, purchases, top)
    return recommendations.select("customer_key", "position", "part_key", "score")


def part_recommendations(
    spark: SparkSession,
    source: StarSource,
    year: int = 1998,
    top: int = 10,
    sweeps: int = 2,
) -> DataFrame:
    """Recommend parts that each customer had not ordered before `year`."""
    facts = get_attributable_facts(open_star(spark, source))
    training_df = facts.filter(
        all_keys_known("part_key") & (year_from_key("order_date_key") < year)
    )
    return recommend_parts(training_df, top, sweeps)


def _cluster_customers(purchases: DataFrame, num_iterations: int) -> DataFrame:
    """Return each customer's cluster label (`taste`) and count of purchased parts (`owned`).

    Runs label propagation on the purchase graph (Barber and Clark, 2009). Each part starts with its
    own label, and each iteration updates part labels and then customer labels from their neighbours.
    Edge weights increase with purchase frequency and decrease with part popularity.
    """
    weight_expr = "CAST(log1p(lines) * log1p(1 / reach) AS decimal(12,6)) AS weight"
    edges = materialize(purchases.selectExpr(*PURCHASE_KEY, weight_expr))
    customer_labels = _select_best_labels(
        edges.withColumn("taste", F.col("part_key")), "customer_key"
    )
    for _ in range(num_iterations):
        part_labels = _select_best_labels(
            edges.join(customer_labels, "customer_key"), "part_key"
        )
        customer_labels = _select_best_labels(
            edges.join(part_labels, "part_key"), "customer_key"
        )
    part_counts = edges.groupBy("customer_key").agg(count_rows().alias("owned"))
    return materialize(customer_labels.join(part_counts, "customer_key"))


def _select_best_labels(edges: DataFrame, node_col: str) -> DataFrame:
    """Select the label (`taste`) that maximizes observed minus expected edge weight per node."""
    label_weights = materialize(
        edges.groupBy(node_col, "taste").agg(F.sum("weight").alias("weight"))
    )
    label_totals = label_weights.groupBy("taste").agg(
        F.sum("weight").cast("double").alias("size")
    )
    degrees = label_weights.groupBy(node_col).agg(
        F.sum("weight").cast("double").alias("degree")
    )
    expected_weight = (
        F.col("size") * F.col("degree") / label_weights.agg(F.sum("weight")).first()[0]
    )
    candidates = label_weights.join(prepare_for_skew_join(label_totals), "taste").join(
        prepare_for_skew_join(degrees), node_col
    )
    best_label = F.max_by(
        "taste", F.struct(F.col("weight") - expected_weight, -F.col("taste"))
    )
    return materialize(candidates.groupBy(node_col).agg(best_label.alias("taste")))


def _rank_parts_by_cluster(
    purchases: DataFrame, customer_clusters: DataFrame, part_popularity: DataFrame
) -> DataFrame:
    """Compute the `score` and `rank` of every part purchased within each cluster (`taste`)."""
    cluster_sizes = customer_clusters.groupBy("taste").agg(
        count_rows().alias("members")
    )
    buyer_counts = (
        purchases.join(customer_clusters, "customer_key")
        .groupBy("taste", "part_key")
        .count()
    )
    score_expr = f"(count + {SHRINKAGE} * reach) / (members + {SHRINKAGE})"
    scored_df = (
        buyer_counts.join(part_popularity, "part_key")
        .join(prepare_for_skew_join(cluster_sizes), "taste")
        .selectExpr(
            "taste",
            "part_key",
            f"{score_expr} AS score",
            f"-{score_expr} AS descending",
        )
        .union(
            part_popularity.selectExpr(str(GLOBAL_CLUSTER), "part_key", "0D", "-reach")
        )
    )
    order_cols = ["descending", "part_key"]
    return add_window_columns(
        assign_range_slices(scored_df, ["taste", *order_cols]),
        ["taste"],
        order_cols,
        running={"rank": "1"},
    )


def _select_candidate_parts(
    customer_clusters: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Select each customer's `owned + top` highest-ranked parts, so enough are unpurchased.

    Ranks are generated in blocks to avoid skew from customers who purchased most of the catalog.
    """
    blocks = customer_clusters.selectExpr(
        "customer_key",
        "taste",
        f"owned + {top} AS last",
        f"explode(sequence(1, owned + {top}, {RANKS_PER_BLOCK})) AS first",
    )
    ranks = blocks.repartition("customer_key", "first").selectExpr(
        "customer_key",
        "taste",
        f"explode(sequence(first, least(first + {RANKS_PER_BLOCK - 1}, last))) AS rank",
    )
    return ranks.join(prepare_for_skew_join(rankings), ["taste", "rank"]).select(
        *PURCHASE_KEY, "score", "rank"
    )


def _select_top_unpurchased(
    candidates: DataFrame, purchases: DataFrame, top: int
) -> DataFrame:
    unpurchased_df = candidates.join(purchases, PURCHASE_KEY, "left_anti")
    return top_per_group(
        unpurchased_df, ["customer_key"], [F.desc("score"), "rank", "part_key"], top
    )
