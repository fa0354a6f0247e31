"""Build the customer, part, date and month dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import date_key, month_key
from starmart.operators.calendars import Calendar
from starmart.operators.members import add_unknown_member, flatten_hierarchy
from starmart.plans.model import (
    CUSTOMERS_DIM,
    DATE_DIM,
    MONTH_DIM,
    PARTS_DIM,
    UNKNOWN_LABELS,
)
from starmart.sources.specs import TableSpec, conform_to_schema

# Map source column names to business names.
CUSTOMER_COLUMN_MAPPING = {
    "c_custkey": "key",
    "c_name": "name",
    "c_address": "address",
    "n_name": "nation",
    "r_name": "region",
    "c_phone": "phone",
}
PART_COLUMN_MAPPING = {
    "p_partkey": "key",
    "p_name": "name",
    "p_mfgr": "manufacturer",
    "p_brand": "brand",
    "p_type": "type",
    "p_size": "size",
    "p_container": "container",
    "p_retailprice": "price",
}

# Attributes derived from `date`; each calendar dimension uses those declared in its schema.
CALENDAR_ATTRIBUTES = {
    "day_of_week_name": "date_format(date, 'EEEE')",
    "day_of_week": "dayofweek(date)",
    "day_of_month": "dayofmonth(date)",
    "day_of_year": "dayofyear(date)",
    "week_of_year": "weekofyear(date)",
    "month_name": "date_format(date, 'MMMM')",
    "month_number": "month(date)",
    "quarter": "quarter(date)",
    "year": "year(date)",
    "is_weekend": "weekday(date) >= 5",
    "num_days": "dayofmonth(last_day(date))",
}


def join_customer_geography(
    customers: DataFrame, nations: DataFrame, regions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join customers to their nation and region; `how` is inner or left."""
    geography_levels = [
        (nations, "c_nationkey = n_nationkey"),
        (regions, "n_regionkey = r_regionkey"),
    ]
    return flatten_hierarchy(customers, geography_levels, how)


def describe_customers(
    customers: DataFrame, nations: DataFrame, regions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join customer geography and apply business column names; unmapped columns are unchanged."""
    return join_customer_geography(customers, nations, regions, how).withColumnsRenamed(
        CUSTOMER_COLUMN_MAPPING
    )


def describe_parts(parts: DataFrame) -> DataFrame:
    """Rename part columns to their business names; unmapped columns are unchanged."""
    return parts.withColumnsRenamed(PART_COLUMN_MAPPING)


def build_customer_members(
    customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build dimension rows for customers with a nation and region, plus the unknown member."""
    return _finalize_dimension(
        describe_customers(customers, nations, regions), CUSTOMERS_DIM
    )


def build_part_members(parts: DataFrame) -> DataFrame:
    """Build dimension rows for all parts, including unsold ones, plus the unknown member."""
    return _finalize_dimension(describe_parts(parts), PARTS_DIM)


def build_date_members(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build one dimension row per calendar day, plus the unknown member."""
    return _build_calendar_members(
        calendar.days(spark).withColumn("key", date_key("date")), DATE_DIM
    )


def build_month_members(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build one dimension row per calendar month, plus the unknown member."""
    months_df = calendar.months(spark).withColumn("key", month_key("date"))
    return _build_calendar_members(months_df, MONTH_DIM)


def _build_calendar_members(periods_df: DataFrame, spec: TableSpec) -> DataFrame:
    attribute_names = CALENDAR_ATTRIBUTES.keys() & spec.columns.keys()
    attributes = {name: F.expr(CALENDAR_ATTRIBUTES[name]) for name in attribute_names}
    return _finalize_dimension(periods_df.withColumns(attributes), spec)


def _finalize_dimension(df: DataFrame, spec: TableSpec) -> DataFrame:
    return add_unknown_member(
        conform_to_schema(df, spec.columns), UNKNOWN_LABELS[spec.name]
    )
