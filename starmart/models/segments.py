"""Behavioural customer segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.star import StarSource, open_star
from starmart.reports.customers import compute_rfm_measures
from starmart.session import materialize


def assign_segments(
    df: DataFrame, measure_cols: Sequence[str], num_segments: int, seed: int
) -> DataFrame:
    """Add a 1-based `segment` column using k-means on log-transformed, standardized measures.

    Negative measures are treated as 0. The log transform prevents a few very large customers from
    forming their own segments.
    """
    df = materialize(df)
    log_exprs = [f"log1p(greatest({name}, 0))" for name in measure_cols]
    row_count, *stats = df.selectExpr(
        "count(*)", *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    if row_count < 2 or num_segments < 2:
        return df.withColumn("segment", F.lit(1))
    scaled_features = [
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(log_exprs, stats, strict=True)
    ]
    features_df = df.withColumn("features", array_to_vector(F.array(*scaled_features)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    return model.transform(features_df).selectExpr(
        *df.columns, "prediction + 1 AS segment"
    )


def customer_segments(
    spark: SparkSession, source: StarSource, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Segment customers with purchases by recency, order frequency and net sales (RFM)."""
    rfm_df = compute_rfm_measures(open_star(spark, source))
    return assign_segments(
        rfm_df, ["recency_days", "order_count", "net_sales"], segments, seed
    )
