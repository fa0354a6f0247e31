"""Billed revenue at order line grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.measures import MONEY_TYPE
from starmart.operators.allocation import allocate
from starmart.plans.facts import build_fact_rows
from starmart.plans.model import (
    DIMENSION_FOREIGN_KEYS,
    DIMENSION_KEY_COLUMNS,
    SALES_FACTS,
)
from starmart.quality.quarantine import split_latest_records
from starmart.session import run_concurrently
from starmart.sources.extracts import HEADER_KEY, LINE_KEY, Extracts, Sources
from starmart.sources.specs import TableSpec
from starmart.sources.warehouse import overwrite_table

FACT_COLUMNS = (*SALES_FACTS.primary_key, *DIMENSION_KEY_COLUMNS, "gross_sales")
ALLOCATED_FACTS = TableSpec(
    name="allocated_sales_facts",
    description="Each order line once, with its share of the order's billed total",
    columns={name: SALES_FACTS.columns[name] for name in FACT_COLUMNS}
    | {"allocated_total": MONEY_TYPE},
    required=SALES_FACTS.required,
    primary_key=SALES_FACTS.primary_key,
    foreign_keys=DIMENSION_FOREIGN_KEYS,
)


def order_total_allocation(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Write each order's billed total allocated to its lines by gross sales, exact to the cent.

    Lines and headers are deduplicated first, keeping the latest record per key.
    """
    sources = Sources.at(spark, source)
    (lines, _), (headers, _) = run_concurrently(
        spark,
        lambda: split_latest_records(sources["src_lineitem"], LINE_KEY),
        lambda: split_latest_records(sources["src_orders"], HEADER_KEY),
    )
    allocated = allocate(
        build_fact_rows(lines, headers, ["o_totalprice"]).select(
            *FACT_COLUMNS, "o_totalprice"
        ),
        group="order_num",
        member="line_item_num",
        amount="o_totalprice",
        weight="gross_sales",
        share="allocated_total",
    )
    return overwrite_table(allocated, ALLOCATED_FACTS, target)
