"""Point-in-time reports that join facts to the dimension version valid on the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import year_from_key, all_keys_known
from starmart.functions.measures import count_rows, safe_divide, sum_measures
from starmart.maintenance.history import all_states, customer_versions, price_periods
from starmart.operators.history import value_as_of
from starmart.operators.star import lookup, join_dimensions
from starmart.plans.model import CUSTOMERS_DIM, UNKNOWN_LABELS
from starmart.plans.star import DerivedStar
from starmart.session import materialize
from starmart.sources.extracts import Extracts, Sources


def compare_historical_and_current_regions(
    facts: DataFrame, customer_history: DataFrame
) -> DataFrame:
    """Aggregate lines and net sales by the customer's region at order time and current region."""
    daily_totals = facts.groupBy("customer_key", "order_date_key").agg(
        count_rows().alias("lines"), *sum_measures("net_sales")
    )
    as_ordered = value_as_of(
        daily_totals, customer_history, "customer_key", "order_date_key", "region"
    )
    current_lookup = lookup(
        "customer_key", customer_history.filter("is_current"), region_current="region"
    )
    region_columns = ["region_as_ordered", "region_current"]
    return (
        join_dimensions(
            as_ordered.withColumnRenamed("region", "region_as_ordered"), current_lookup
        )
        .fillna(UNKNOWN_LABELS[CUSTOMERS_DIM.name]["region"], region_columns)
        .groupBy(*region_columns)
        .agg(F.sum("lines").alias("line_count"), *sum_measures("net_sales"))
    )


def sales_by_region_as_ordered(spark: SparkSession, source: Extracts) -> DataFrame:
    """Attribute sales to the customer's region at order time, alongside their current region."""
    sources = Sources.at(spark, source)
    states = all_states(sources, "src_customer")
    history = customer_versions(states, *sources.open("src_nation", "src_region"))
    region_history = history.select(
        "key", "region", "valid_from", "valid_to", "is_current"
    )
    return compare_historical_and_current_regions(
        DerivedStar(sources).sales_facts, materialize(region_history)
    )


def compute_realized_prices(facts: DataFrame, price_history: DataFrame) -> DataFrame:
    """Compare gross sales with their value at order-date list prices, per part and order year."""
    grain = ["part_key", "order_date_key"]
    sales = facts.filter(all_keys_known(*grain)).dropna(
        subset=["num_parts", "gross_sales"]
    )
    prices = value_as_of(
        sales.select(*grain).distinct(), price_history, *grain, "price"
    )
    return (
        sales.join(prices.filter("price IS NOT NULL"), grain)
        .groupBy("part_key", year_from_key("order_date_key").alias("order_year"))
        .agg(
            count_rows().alias("line_count"),
            count_rows("gross_sales < num_parts * price").alias("lines_below_list"),
            *sum_measures("gross_sales"),
            F.expr("sum(num_parts * price) AS list_value"),
        )
        .withColumn("realization", safe_divide("gross_sales", "list_value"))
    )


def list_price_realization(spark: SparkSession, source: Extracts) -> DataFrame:
    """Compare each part's selling price with its list price as of the order date."""
    sources = Sources.at(spark, source)
    history = price_periods(all_states(sources, "src_part"))
    return compute_realized_prices(DerivedStar(sources).sales_facts, history)
