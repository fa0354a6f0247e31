"""Constraint checks that run on an existing warehouse or on the extracts before a build."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY, year_from_key
from starmart.functions.measures import total
from starmart.operators.constraints import (
    summarize_foreign_keys,
    count_nulls,
    find_duplicate_keys,
)
from starmart.operators.frames import union_all
from starmart.plans.model import FACT_TABLES, SALES_FACTS, TABLES
from starmart.plans.star import StagedStar, Star, StarSource, open_star
from starmart.session import run_concurrently
from starmart.sources.specs import TableSpec


def check_not_null(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count nulls in every column of the seven tables. Required columns fail on any null."""
    star = open_star(spark, source, derive=StagedStar)

    def check_table(spec: TableSpec) -> DataFrame:
        return count_nulls(star[spec.name]).select(
            F.lit(spec.name).alias("table_name"),
            "column_name",
            F.col("column_name").isin(*spec.required).alias("is_required"),
            "row_count",
            "null_count",
        )

    null_counts = union_all(map(check_table, TABLES))
    return null_counts.selectExpr("*", "NOT is_required OR null_count = 0 AS passed")


def check_primary_keys(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return duplicate primary key values. `distinct_rows` is 1 for exact duplicates."""
    star = open_star(spark, source, derive=StagedStar)

    def check_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        key_exprs = (
            f"CAST({col} AS BIGINT) AS key_{i}"
            for i, col in enumerate(spec.primary_key, 1)
        )
        return find_duplicate_keys(df, spec.primary_key).selectExpr(
            f"'{spec.name}' AS table_name", *key_exprs, "row_count", "distinct_rows"
        )

    checks = [partial(check_table, spec, star[spec.name]) for spec in TABLES]
    duplicates = union_all(run_concurrently(spark, *checks))
    return duplicates.select(
        "table_name", "key_1", "key_2", "key_3", "row_count", "distinct_rows"
    )


def check_foreign_keys(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return fact and snapshot foreign keys that are missing from the referenced dimension."""
    star = open_star(spark, source, derive=StagedStar)

    def check_table(spec: TableSpec) -> DataFrame:
        orphan_keys = summarize_foreign_keys(
            star[spec.name], _get_referenced_dimensions(star, spec)
        ).filter("NOT is_member")
        return orphan_keys.selectExpr(
            f"'{spec.name}' AS table_name",
            "column_name",
            "key AS missing_key",
            "row_count",
        )

    return union_all(map(check_table, FACT_TABLES))


def unknown_member_usage(spark: SparkSession, source: StarSource) -> DataFrame:
    """Summarize facts and revenue with unknown or missing members by foreign key and order year."""
    star = open_star(spark, source)
    facts = star.sales_facts.withColumn("order_year", year_from_key("order_date_key"))
    is_resolved = f"is_member AND key <> {UNKNOWN_KEY}"
    return (
        summarize_foreign_keys(
            facts,
            _get_referenced_dimensions(star, SALES_FACTS),
            ["order_year"],
            ["net_sales"],
        )
        .groupBy("column_name", "order_year")
        .agg(
            F.expr("sum(row_count) AS fact_count"),
            F.expr(f"sum(IF({is_resolved}, row_count, 0)) AS resolved_count"),
            F.expr(f"sum(IF(key = {UNKNOWN_KEY}, row_count, 0)) AS unknown_count"),
            F.expr("sum(IF(is_member, 0, row_count)) AS missing_count"),
            total("net_sales", where=f"NOT ({is_resolved})").alias(
                "unresolved_net_sales"
            ),
        )
    )


def _get_referenced_dimensions(star: Star, spec: TableSpec) -> dict[str, DataFrame]:
    return {column: star[dimension] for column, dimension in spec.foreign_keys.items()}
