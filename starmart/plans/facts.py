"""Build the sales fact table and its periodic snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import date_key, coalesce_unknown_key
from starmart.functions.measures import flag_equals, net_sales
from starmart.operators.snapshots import (
    fill_calendar,
    roll_up,
    sum_by_grain,
    sum_on_calendar,
)
from starmart.plans.model import (
    DAILY_SNAPSHOT,
    DATE_ROLES,
    DIMENSION_KEY_COLUMNS,
    MONTHLY_SNAPSHOT,
    SALES_FACTS,
    SNAPSHOT_MEASURES,
    YEARLY_SNAPSHOT,
)
from starmart.sources.extracts import HEADER_SCHEMA, LINE_SCHEMA
from starmart.sources.specs import conform_to_schema

# Source values of `l_linestatus` for fulfilled lines and `l_returnflag` for returned lines.
FULFILLED = "F"
RETURNED = "R"

HAS_LINE_KEY = "l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL"
FACT_HEADER = {
    name: HEADER_SCHEMA[name] for name in ("o_orderkey", "o_custkey", "o_orderdate")
}


def build_fact_rows(
    lines_df: DataFrame, headers_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Build sales facts by joining line items with a non-null line key to their order headers.

    Source columns in `carry` are passed through. There is no deduplication or dimension lookup:
    null foreign keys become the unknown key, and orphan keys are left unchanged. `lines_df` may be
    a streaming DataFrame.
    """
    joined_df = lines_df.filter(HAS_LINE_KEY).join(
        headers_df, F.expr("l_orderkey = o_orderkey")
    )
    facts_df = joined_df.withColumns(
        {
            "order_num": F.col("l_orderkey"),
            "line_item_num": F.col("l_linenumber"),
            "customer_key": coalesce_unknown_key("o_custkey"),
            "part_key": coalesce_unknown_key("l_partkey"),
            "num_parts": F.col("l_quantity"),
            "gross_sales": F.col("l_extendedprice"),
            "discount": F.col("l_discount"),
            "tax": F.col("l_tax"),
            "is_fulfilled": flag_equals("l_linestatus", FULFILLED),
            "is_returned": flag_equals("l_returnflag", RETURNED),
            **{
                key_col: coalesce_unknown_key(date_key(date_col))
                for key_col, date_col in DATE_ROLES.items()
            },
        }
    )
    net_sales_expr = net_sales("gross_sales", "discount", "tax", "is_returned")
    return facts_df.withColumn("net_sales", net_sales_expr).selectExpr(
        *SALES_FACTS.columns, *carry
    )


def build_conformed_fact_rows(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Build sales facts from a source with floating-point amounts, timestamps or fewer date roles.

    Amounts are rounded to cents first; NaN, infinite and out-of-range values become null.
    Missing commit or receipt date columns map to the unknown key.
    """
    return build_fact_rows(
        conform_to_schema(
            lines_df,
            LINE_SCHEMA,
            optional=("l_commitdate", "l_receiptdate"),
            lenient=True,
        ),
        conform_to_schema(headers_df, FACT_HEADER, lenient=True),
    )


def build_snapshot_entries(facts_df: DataFrame) -> DataFrame:
    """Project each fact onto the daily snapshot's keys and measures, without aggregating."""
    return facts_df.selectExpr(
        *DAILY_SNAPSHOT.primary_key,
        "num_parts",
        "IF(is_returned = 1, num_parts, 0) AS num_parts_returned",
        "gross_sales",
        "IF(is_returned = 1, gross_sales, 0) AS sales_returned",
        "net_sales",
    )


def align_to_calendar(entries_df: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Filter snapshot entries to receipt dates in `date_dim` and add a zero row per empty day."""
    return fill_calendar(
        entries_df,
        date_dim,
        "receipt_date_key",
        DIMENSION_KEY_COLUMNS,
        SNAPSHOT_MEASURES,
    )


def sum_per_day(entries_df: DataFrame, clustered: bool = False) -> DataFrame:
    """Aggregate snapshot entries by receipt date, customer and part."""
    daily_df = sum_by_grain(
        entries_df, DAILY_SNAPSHOT.primary_key, SNAPSHOT_MEASURES, clustered
    )
    return conform_to_schema(daily_df, DAILY_SNAPSHOT.columns)


def daily_rows(
    facts_df: DataFrame, date_dim: DataFrame, clustered: bool = False
) -> DataFrame:
    """Build the daily snapshot, excluding facts whose receipt date is not in `date_dim`.

    Output `clustered` by day takes several passes over `facts_df`, which should be persisted.
    """
    entries_df = build_snapshot_entries(facts_df)
    if clustered:
        return sum_per_day(align_to_calendar(entries_df, date_dim), clustered)
    daily_df = sum_on_calendar(
        entries_df,
        date_dim,
        "receipt_date_key",
        DIMENSION_KEY_COLUMNS,
        SNAPSHOT_MEASURES,
    )
    return conform_to_schema(daily_df, DAILY_SNAPSHOT.columns)


def monthly_rows(daily_df: DataFrame, clustered: bool = False) -> DataFrame:
    """Build the monthly snapshot from the daily snapshot or its unaggregated entries."""
    monthly_df = roll_up(
        daily_df,
        "receipt_date_key",
        "receipt_month_key",
        DIMENSION_KEY_COLUMNS,
        SNAPSHOT_MEASURES,
        clustered,
    )
    return conform_to_schema(monthly_df, MONTHLY_SNAPSHOT.columns)


def roll_up_to_years(monthly_df: DataFrame, clustered: bool = False) -> DataFrame:
    """Build the yearly snapshot from the monthly snapshot or its unaggregated entries."""
    yearly_df = roll_up(
        monthly_df,
        "receipt_month_key",
        "receipt_year_key",
        DIMENSION_KEY_COLUMNS,
        SNAPSHOT_MEASURES,
        clustered,
    )
    return conform_to_schema(yearly_df, YEARLY_SNAPSHOT.columns)
