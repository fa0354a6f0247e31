"""The star schema as DataFrames, either read from storage or derived from the source extracts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.keys import all_keys_known, parent_period_key
from starmart.operators.calendars import Calendar
from starmart.plans import dimensions, facts
from starmart.plans.model import DATE_DIM, DEFAULT_CALENDAR, TABLES
from starmart.session import materialize_as_parquet
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.warehouse import Warehouse


class DerivedStar:
    """The seven tables as queries over the source extracts, joining line items to orders once.

    `daily_sales` and `monthly_sales` have the same columns and totals as the two snapshots, but may
    contain multiple rows per key and are not zero-filled. Reports that aggregate anyway can use
    them to avoid a full shuffle of the fact table.
    """

    def __init__(self, sources: Sources, calendar: Calendar = DEFAULT_CALENDAR) -> None:
        self.sources = sources
        self.calendar = calendar

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def customers_dim(self) -> DataFrame:
        extracts = self.sources.open("src_customer", "src_nation", "src_region")
        return dimensions.build_customer_members(*extracts)

    @cached_property
    def parts_dim(self) -> DataFrame:
        return dimensions.build_part_members(self.sources["src_part"])

    @cached_property
    def date_dim(self) -> DataFrame:
        return dimensions.build_date_members(self.sources.spark, self.calendar)

    @cached_property
    def month_dim(self) -> DataFrame:
        return dimensions.build_month_members(self.sources.spark, self.calendar)

    @cached_property
    def sales_facts(self) -> DataFrame:
        return facts.build_fact_rows(*self.sources.open("src_lineitem", "src_orders"))

    @cached_property
    def daily_sales(self) -> DataFrame:
        in_range_or_unknown = self.calendar.holds("receipt_date_key") | ~all_keys_known(
            "receipt_date_key"
        )
        return facts.build_snapshot_entries(self.sales_facts).filter(
            in_range_or_unknown
        )

    @cached_property
    def monthly_sales(self) -> DataFrame:
        monthly_df = self.daily_sales.withColumn(
            "receipt_month_key", parent_period_key("receipt_date_key")
        )
        return monthly_df.drop("receipt_date_key")

    @cached_property
    def daily_sales_snapshot(self) -> DataFrame:
        return facts.daily_rows(self.sales_facts, self.date_dim)

    @cached_property
    def monthly_sales_snapshot(self) -> DataFrame:
        return facts.monthly_rows(self.daily_sales_snapshot)


class StagedStar(DerivedStar):
    """A `DerivedStar` that materializes upstream fact tables, for jobs that read all of them."""

    @cached_property
    def sales_facts(self) -> DataFrame:
        return materialize_as_parquet(DerivedStar(self.sources).sales_facts)

    @cached_property
    def daily_sales_snapshot(self) -> DataFrame:
        return materialize_as_parquet(facts.daily_rows(self.sales_facts, self.date_dim))


class StoredStar:
    """The tables of an existing warehouse, exposed under the same names as in `DerivedStar`."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._tables = {spec.name: warehouse.table(spec).read() for spec in TABLES}
        self.customers_dim = self["customers_dim"]
        self.parts_dim = self["parts_dim"]
        self.date_dim = self["date_dim"]
        self.month_dim = self["month_dim"]
        self.sales_facts = self["sales_facts"]
        self.daily_sales = self.daily_sales_snapshot = self["daily_sales_snapshot"]
        self.monthly_sales = self.monthly_sales_snapshot = self[
            "monthly_sales_snapshot"
        ]

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar.spanning(self.date_dim)


Star = DerivedStar | StoredStar
StarSource = Star | Extracts


def open_star(
    spark: SparkSession,
    source: StarSource,
    calendar: Calendar = DEFAULT_CALENDAR,
    derive: type[DerivedStar] = DerivedStar,
) -> Star:
    """Load the star schema from a warehouse path, or derive it from extracts and `calendar`."""
    if isinstance(source, Star):
        return source
    if isinstance(source, str):
        warehouse = Warehouse(spark, source)
        if warehouse.table(DATE_DIM).exists():
            return StoredStar(warehouse)
    return derive(Sources.at(spark, source), calendar)


def get_attributable_facts(star: Star) -> DataFrame:
    """Return facts with a known customer key and an order date within the calendar range."""
    return star.sales_facts.filter(
        all_keys_known("customer_key") & star.calendar.holds("order_date_key")
    )
