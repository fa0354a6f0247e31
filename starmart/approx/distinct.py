"""Approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import parent_period_key
from starmart.functions.measures import count_rows
from starmart.operators.frames import union_all
from starmart.operators.star import lookup, join_dimensions
from starmart.plans.star import StarSource, get_attributable_facts, open_star
from starmart.sources.extracts import EXTRACT_SCHEMAS, Extracts, Sources
from starmart.sources.specs import TableSpec
from starmart.sources.warehouse import overwrite_table

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

BUYER_SKETCHES = TableSpec(
    name="buyer_sketches",
    description="Lines and a mergeable sketch of distinct buyers, per brand and order month",
    columns={
        "brand": "string",
        "month_key": "bigint",
        "line_count": "bigint",
        "buyers": "binary",
    },
    required=("month_key", "line_count", "buyers"),
    primary_key=("brand", "month_key"),
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, max length and approximate distinct count in one pass."""

    def build_stats_sql(name: str, sql_type: str) -> str:
        max_length = (
            f"max(length(`{name}`))" if sql_type == "string" else "CAST(NULL AS INT)"
        )
        hashed = f"IF(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        return f"""struct('{name}' AS column_name, count(*) AS row_count,
            count_if(`{name}` IS NULL) AS null_count, {max_length} AS max_length,
            hll_sketch_estimate(hll_sketch_agg({hashed}, {HLL_LG_CONFIG_K})) AS distinct_estimate)"""

    column_stats = ", ".join(
        build_stats_sql(name, sql_type) for name, sql_type in df.dtypes
    )
    return df.selectExpr(f"array({column_stats}) AS columns").selectExpr(
        "inline(columns)"
    )


def approx_source_profile(spark: SparkSession, source: Extracts) -> DataFrame:
    """Profile every column of the six source extracts before loading."""
    tables = zip(
        EXTRACT_SCHEMAS, Sources.at(spark, source).open(*EXTRACT_SCHEMAS), strict=True
    )
    return union_all(
        profile_columns(df).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in tables
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up sketches to line counts and estimated buyers per brand by month, year and overall."""
    periods = "stack(3, 'month', month_key, 'year', month_key div 100, 'all', 0L)"
    return (
        sketches.selectExpr(
            "brand", "line_count", "buyers", f"{periods} AS (grain, period_key)"
        )
        .groupBy("brand", "grain", "period_key")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def approx_distinct_buyers(
    spark: SparkSession, source: StarSource, target: str | None = None
) -> DataFrame:
    """Write an HLL sketch of buyers per brand and order month, then roll up the sketches."""
    star = open_star(spark, source)
    sketches = (
        join_dimensions(
            get_attributable_facts(star), lookup("part_key", star.parts_dim, "brand")
        )
        .groupBy("brand", parent_period_key("order_date_key").alias("month_key"))
        .agg(
            count_rows().alias("line_count"),
            F.hll_sketch_agg("customer_key", HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    return estimate_buyers_per_period(overwrite_table(sketches, BUYER_SKETCHES, target))
