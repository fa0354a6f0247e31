"""Aggregate navigation: route each request to the coarsest fact table that can serve it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import all_keys_known
from starmart.operators.calendars import Calendar
from starmart.operators.frames import union_all
from starmart.operators.star import date_role, lookup, star_query
from starmart.plans.model import (
    DATE_DIM,
    DEFAULT_CALENDAR,
    FACT_TABLES,
    MONTH_DIM,
    PARTS_DIM,
)
from starmart.plans.stages import build_facts
from starmart.plans.star import DerivedStar
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.specs import TableSpec
from starmart.sources.warehouse import Warehouse

# Day attributes per calendar dimension. A month's own key and date do not apply to its days.
DAY_ATTRIBUTES = {
    DATE_DIM.name: set(DATE_DIM.columns),
    MONTH_DIM.name: set(MONTH_DIM.columns) - {"key", "date"},
}


class AggregateRequest(NamedTuple):
    """A request for net sales by brand and a calendar `attribute` of a date `role`, e.g. `ship`."""

    name: str
    role: str
    attribute: str


STANDARD_REQUESTS = (
    AggregateRequest("receipt_quarter", "receipt", "quarter"),
    AggregateRequest("receipt_weekday", "receipt", "day_of_week"),
    AggregateRequest("ship_year", "ship", "year"),
)


def find_calendar_key(spec: TableSpec, role: str, attribute: str) -> str | None:
    """Return the foreign key to a calendar dimension providing `attribute` for `role`, if any."""
    for column, dimension in spec.foreign_keys.items():
        if column.startswith(f"{role}_") and attribute in DAY_ATTRIBUTES.get(
            dimension, ()
        ):
            return column
    return None


def find_coarsest_table(request: AggregateRequest) -> TableSpec:
    """Return the coarsest fact table whose foreign keys can resolve the requested attribute."""
    for spec in reversed(FACT_TABLES):
        if find_calendar_key(spec, request.role, request.attribute):
            return spec
    raise ValueError(
        f"no fact table has the {request.attribute} of a {request.role} date"
    )


def execute_request(
    request: AggregateRequest, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the request's non-zero totals for sales with a receipt date within the calendar.

    All three fact tables fully cover those sales, so the totals are the same whichever is used.
    """
    spec = find_coarsest_table(request)
    receipt_key = find_calendar_key(spec, "receipt", "year")
    periods = tables[spec.foreign_keys[receipt_key]].filter(all_keys_known("key"))
    role_key = find_calendar_key(spec, request.role, request.attribute)
    totals = star_query(
        tables[spec.name].join(
            F.broadcast(periods), F.expr(f"{receipt_key} = key"), "left_semi"
        ),
        [
            date_role(
                role_key, tables[spec.foreign_keys[role_key]], period=request.attribute
            ),
            lookup("part_key", tables[PARTS_DIM.name], "brand"),
        ],
        by=["brand", "period"],
        measures=["net_sales"],
    )
    return totals.filter("net_sales <> 0").select(
        F.lit(request.name).alias("request"), "*", F.lit(spec.name).alias("served_from")
    )


def aggregate_navigation(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    requests: Sequence[AggregateRequest] = STANDARD_REQUESTS,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Run requests against the tables at `target`, first building missing ones from `source`."""
    sources = Sources.at(spark, source)
    star = DerivedStar(sources, calendar)
    dimensions = (PARTS_DIM, DATE_DIM, MONTH_DIM)
    warehouse = Warehouse(spark, target)
    missing_specs = [
        spec for spec in dimensions + FACT_TABLES if not warehouse.table(spec).exists()
    ]
    if missing_specs:
        with warehouse.run():
            warehouse.overwrite_all(
                *((s, star[s.name]) for s in missing_specs if s in dimensions)
            )
            if any(spec in FACT_TABLES for spec in missing_specs):
                build_facts(warehouse, sources)
    tables = {spec.name: warehouse.read(spec) for spec in dimensions + FACT_TABLES}
    return union_all(execute_request(request, tables) for request in requests)
