"""Deterministic order-level sampling for quick exploration."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.operators.frames import join_null_safe
from starmart.operators.star import lookup, join_dimensions
from starmart.plans.model import SALES_FACTS
from starmart.plans.star import StarSource, open_star
from starmart.sources.warehouse import overwrite_table

HASH_RANGE = 2**40

SAMPLED_FACTS = replace(
    SALES_FACTS,
    name="sampled_sales_facts",
    description="The facts of a random sample of orders; sum measures times weight to estimate",
    columns={**SALES_FACTS.columns, "weight": "decimal(18,8)"},
    layout=None,
)


def sample_orders(facts: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all facts for about `fraction` of the orders, with an inverse-probability `weight`.

    Sampling is based on a hash of the order number and seed, so it is independent of partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    hash_bucket = f"pmod(xxhash64({seed}L, order_num), {HASH_RANGE})"
    sampled = facts.filter(f"{hash_bucket} < {round(fraction * HASH_RANGE)}")
    return sampled.withColumn("weight", F.lit(1 / fraction))


def approx_sales_from_sample(
    spark: SparkSession,
    source: StarSource,
    target: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Write a sample of orders and use it to estimate net sales by region."""
    star = open_star(spark, source)
    region_lookup = lookup("customer_key", star.customers_dim, "region")
    sample = overwrite_table(
        sample_orders(star.sales_facts, fraction, seed), SAMPLED_FACTS, target
    )
    estimates = (
        join_dimensions(sample, region_lookup)
        .groupBy("region")
        .agg(
            F.count_distinct("order_num").alias("sampled_orders"),
            total("net_sales * weight").alias("net_sales_estimate"),
        )
    )
    population = (
        join_dimensions(
            star.sales_facts.select("order_num", "customer_key").distinct(),
            region_lookup,
        )
        .groupBy("region")
        .agg(F.count_distinct("order_num").alias("order_count"))
    )
    return join_null_safe(population, estimates, ["region"], "left").fillna(0)
