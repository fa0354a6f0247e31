"""The three stages of a warehouse build: setup, dimensions and facts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starmart.functions.catalog import register_sql_functions
from starmart.functions.keys import year_from_key, all_keys_known
from starmart.operators.calendars import Calendar
from starmart.plans.dimensions import build_date_members, build_month_members
from starmart.plans.facts import daily_rows, monthly_rows
from starmart.plans.model import (
    DAILY_SNAPSHOT,
    DATE_DIM,
    DEFAULT_CALENDAR,
    DIMENSIONS,
    MONTH_DIM,
    MONTHLY_SNAPSHOT,
    SALES_FACTS,
    TABLES,
    build_receipt_layout,
)
from starmart.plans.star import DerivedStar, StoredStar
from starmart.sources.extracts import EXTRACT_SCHEMAS, Sources
from starmart.sources.specs import TableSpec
from starmart.sources.warehouse import Warehouse


def set_up_catalog(warehouse: Warehouse, namespace: str | None = None) -> str:
    """Create the warehouse namespace and register its SQL functions and views of existing tables.

    This is idempotent and does not modify any table. A new session with its own catalog uses it
    to attach to a warehouse. Returns the namespace.
    """
    namespace = warehouse.create_namespace(namespace)
    register_sql_functions(warehouse.spark, namespace)
    for table in map(warehouse.table, TABLES):
        if table.exists():
            warehouse.expose(table)
    return namespace


def build_dimensions(
    warehouse: Warehouse, sources: Sources, calendar: Calendar
) -> None:
    """Overwrite the four dimension tables. They are independent, so the writes run in parallel."""
    star = DerivedStar(sources, calendar)
    warehouse.overwrite_all(*((spec, star[spec.name]) for spec in DIMENSIONS))


def build_facts(
    warehouse: Warehouse, sources: Sources, partition_by: str | None = None
) -> None:
    """Overwrite the fact table, then rebuild each snapshot from its stored upstream table.

    `partition_by` is `year`, `month` or `day`. By default, existing tables keep their partitioning
    and new tables are partitioned by month. Partitioning by year avoids a shuffle of the fact
    table here, but makes later merges rewrite far more data.
    Raises `MissingTableError` before writing anything if `date_dim` does not exist.
    """

    def write(
        spec: TableSpec, key_column: str, df: DataFrame, clustered: bool = False
    ) -> DataFrame:
        layout = (
            build_receipt_layout(key_column, partition_by) if partition_by else None
        )
        return warehouse.table(spec).overwrite(df, layout, clustered)

    date_dim = warehouse.read(DATE_DIM)
    facts_df = write(SALES_FACTS, "receipt_date_key", DerivedStar(sources).sales_facts)
    daily_df = daily_rows(facts_df, date_dim, clustered=True)
    stored_daily_df = write(
        DAILY_SNAPSHOT, "receipt_date_key", daily_df, clustered=True
    )
    monthly_df = monthly_rows(stored_daily_df, clustered=True)
    write(MONTHLY_SNAPSHOT, "receipt_month_key", monthly_df, clustered=True)


def build_warehouse(
    warehouse: Warehouse,
    sources: Sources,
    calendar: Calendar = DEFAULT_CALENDAR,
    *,
    namespace: str | None = None,
    partition_by: str | None = None,
    resume: bool = False,
) -> None:
    """Build or refresh all seven tables in one run, stopping at the first stage that fails.

    A missing source table or column fails the run before it writes anything. With `resume`, stages
    completed by the warehouse's previous run with the same calendar are skipped.
    """
    sources.open(*EXTRACT_SCHEMAS)
    stages = {
        "dimensions": partial(build_dimensions, warehouse, sources, calendar),
        "facts": partial(build_facts, warehouse, sources, partition_by),
    }
    settings = f"calendar {calendar}"
    with warehouse.run():
        if not (resume and warehouse.is_attached()):
            set_up_catalog(warehouse, namespace)
        for stage, run_stage in stages.items():
            resume = resume and warehouse.previous_run_finished(stage, settings)
            if not resume:
                run_stage()
            warehouse.record_stage(stage, settings)


def build_if_absent(
    warehouse: Warehouse, sources: Sources, calendar: Calendar
) -> StoredStar:
    """Return the current warehouse tables, running a full build first if any are missing."""
    if not all(warehouse.table(spec).exists() for spec in TABLES):
        build_warehouse(warehouse, sources, calendar)
    return StoredStar(warehouse)


def extend_calendar(warehouse: Warehouse, calendar: Calendar) -> Calendar:
    """Extend the date and month dimensions to cover all stored receipts and rebuild the snapshots.

    Returns the new calendar, which spans whole years. A placeholder date can add a century of
    empty years. These share one partition until a later extension finds sales in them; all other
    years are partitioned as usual.
    """
    spark = warehouse.spark
    facts_df = warehouse.read(SALES_FACTS)
    receipt_years_df = facts_df.filter(all_keys_known("receipt_date_key")).select(
        year_from_key("receipt_date_key")
    )
    years = [*range(calendar.start.year, calendar.end.year + 1)]
    years += [year for (year,) in receipt_years_df.distinct().collect()]
    active_years_sql = ", ".join(map(str, sorted(set(years))))
    if warehouse.table(DATE_DIM).exists():
        stored_calendar = Calendar.spanning(warehouse.read(DATE_DIM))
        years += [stored_calendar.start.year, stored_calendar.end.year]
    new_calendar = Calendar.of_years(min(years), max(years))
    date_dim, _ = warehouse.overwrite_all(
        (DATE_DIM, build_date_members(spark, new_calendar)),
        (MONTH_DIM, build_month_members(spark, new_calendar)),
    )

    def write(spec: TableSpec, df: DataFrame) -> DataFrame:
        table = warehouse.table(spec)
        key_column = spec.primary_key[0]
        layout = build_receipt_layout(
            key_column, table.last_commit().layout.name.removeprefix("receipt_")
        )
        is_active_year = (
            f"{build_receipt_layout(key_column, 'year').value} IN ({active_years_sql})"
        )
        return table.overwrite(
            df, layout._replace(value=f"IF({is_active_year}, {layout.value}, 0)")
        )

    stored_daily_df = write(DAILY_SNAPSHOT, daily_rows(facts_df, date_dim))
    write(MONTHLY_SNAPSHOT, monthly_rows(stored_daily_df))
    return new_calendar
