"""Jobs that quarantine invalid rows with a reason instead of silently dropping them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY
from starmart.functions.measures import count_rows, sum_measures
from starmart.operators.calendars import Calendar
from starmart.operators.constraints import deduplicate_by_key
from starmart.operators.frames import prepare_for_skew_join, union_all
from starmart.plans.dimensions import join_customer_geography
from starmart.plans.facts import HAS_LINE_KEY, build_fact_rows
from starmart.plans.model import DEFAULT_CALENDAR, SALES_FACTS
from starmart.plans.star import DerivedStar, StarSource, open_star
from starmart.session import run_concurrently, materialize
from starmart.sources.delimited import parse_records
from starmart.sources.extracts import (
    HEADER_KEY,
    LINE_SCHEMA,
    LINE_KEY,
    SCHEMAS,
    Extracts,
    Sources,
)
from starmart.sources.specs import TableSpec
from starmart.sources.warehouse import Warehouse

REASON_FIELD = {"reason": "string"}
DROPPED_CUSTOMERS = TableSpec(
    "dropped_customers", SCHEMAS["src_customer"] | REASON_FIELD
)
DROPPED_LINES = TableSpec("dropped_lines", SCHEMAS["src_lineitem"] | REASON_FIELD)
DROPPED_FACTS = TableSpec(
    "facts_outside_calendar", {**SALES_FACTS.columns, **REASON_FIELD}
)

CLEAN_FACTS = replace(SALES_FACTS, name="clean_sales_facts")
SUSPECT_FACTS = TableSpec(
    "suspect_sales_facts", {**SALES_FACTS.columns, "broken_rules": "string"}
)

DEDUPLICATED_FACTS = replace(
    SALES_FACTS,
    name="deduplicated_sales_facts",
    description="One row per order and line number",
)
COPIES_FIELD = {"copies": "bigint"}
SUPERSEDED_HEADERS = TableSpec(
    "superseded_headers", SCHEMAS["src_orders"] | COPIES_FIELD
)
SUPERSEDED_LINES = TableSpec("superseded_lines", SCHEMAS["src_lineitem"] | COPIES_FIELD)

ACCEPTED_RECORDS = TableSpec(
    "depot_lines",
    {"record_id": "bigint", **LINE_SCHEMA},
    required=("record_id", *LINE_KEY),
    primary_key=("record_id",),
)
REJECTED_RECORDS = TableSpec(
    "rejected_depot_records",
    SCHEMAS["landing_lineitem"] | {"reject_reason": "string"},
    required=("record_id", "reject_reason"),
    primary_key=("record_id",),
)

# Violation condition for each data quality rule. The unknown key is less than every date key.
FACT_RULES = {
    "missing_amount": "num_parts IS NULL OR net_sales IS NULL",
    "quantity_not_positive": "num_parts <= 0",
    "rate_out_of_range": "discount NOT BETWEEN 0 AND 1 OR tax NOT BETWEEN 0 AND 1",
    "shipped_before_ordered": f"nullif(ship_date_key, {UNKNOWN_KEY}) < order_date_key",
    "received_before_shipped": f"nullif(receipt_date_key, {UNKNOWN_KEY}) < ship_date_key",
}


def dropped_customers(
    customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the customers excluded from the dimension, with a `reason` column."""
    with_geography = join_customer_geography(customers, nations, regions, "left")
    return with_geography.filter("r_regionkey IS NULL").selectExpr(
        *customers.columns,
        "IF(n_nationkey IS NULL, 'no_nation', 'no_region') AS reason",
    )


def dropped_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the order lines excluded from the fact table, with a `reason` column."""
    null_key_lines = lines.filter(f"NOT ({HAS_LINE_KEY})").selectExpr(
        "*", "IF(l_orderkey IS NULL, 'null_order_key', 'null_line_number') AS reason"
    )
    order_keys = prepare_for_skew_join(
        headers.selectExpr("o_orderkey AS l_orderkey").distinct()
    )
    orphan_lines = lines.filter(HAS_LINE_KEY).join(
        order_keys, "l_orderkey", "left_anti"
    )
    return null_key_lines.unionByName(
        orphan_lines.withColumn("reason", F.lit("no_order"))
    )


def facts_outside_calendar(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Return the facts excluded from the snapshots, with a `reason` column."""
    unmatched = facts.join(
        F.broadcast(date_dim), F.expr("receipt_date_key = key"), "left_anti"
    )
    return unmatched.withColumn("reason", F.lit("outside_calendar"))


def dropped_rows_quarantine(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Quarantine the full customer, line and fact rows dropped by the build, and list them."""
    sources = Sources.at(spark, source)
    star = DerivedStar(sources, calendar)
    geography = sources["src_nation"], sources["src_region"]
    with Warehouse(spark, target).run() as warehouse:
        customers, lines, facts = warehouse.overwrite_all(
            (DROPPED_CUSTOMERS, dropped_customers(sources["src_customer"], *geography)),
            (
                DROPPED_LINES,
                dropped_lines(sources["src_lineitem"], sources["src_orders"]),
            ),
            (DROPPED_FACTS, facts_outside_calendar(star.sales_facts, star.date_dim)),
        )
    line_columns = ["l_linenumber AS line_item_num", "l_extendedprice AS gross_sales"]
    projections = [
        ("src_customer", customers, "c_custkey", []),
        ("src_lineitem", lines, "l_orderkey", line_columns),
        ("sales_facts", facts, "order_num", ["line_item_num", "gross_sales"]),
    ]
    return union_all(
        df.selectExpr(
            f"'{name}' AS source_table", "reason", f"{key} AS row_key", *extra_columns
        )
        for name, df, key, extra_columns in projections
    )


def with_broken_rules(facts: DataFrame) -> DataFrame:
    """Add `broken_rules`: the comma-separated names of the rules a fact violates, or `none`."""
    checks = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in FACT_RULES.items()
    )
    violations = f"coalesce(nullif(concat_ws(',', {checks}), ''), 'none')"
    # The generator blocks predicate pushdown, so filters don't recompute the underlying expressions.
    return facts.withColumn("broken_rules", F.expr(f"explode(array({violations}))"))


def fact_quality_gate(
    spark: SparkSession, source: StarSource, target: str | None = None
) -> DataFrame:
    """Publish valid facts, quarantine the rest, and return totals for both by `broken_rules`."""
    checked_facts = with_broken_rules(open_star(spark, source).sales_facts)
    with Warehouse(spark, target).run() as warehouse:
        clean, suspect = warehouse.overwrite_all(
            (CLEAN_FACTS, checked_facts.filter("broken_rules = 'none'")),
            (SUSPECT_FACTS, checked_facts.filter("broken_rules <> 'none'")),
        )
    stored_facts = suspect.unionByName(clean.withColumn("broken_rules", F.lit("none")))
    return stored_facts.groupBy("broken_rules").agg(
        count_rows().alias("fact_count"), *sum_measures("gross_sales")
    )


def split_latest_records(
    df: DataFrame, key: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Return the latest record per key and the superseded records, dropping rows with null keys.

    Ties on `loaded_at` go to the row with the greatest remaining values, in column order.
    """
    tiebreakers = [name for name in df.columns if name not in (*key, "loaded_at")]
    return deduplicate_by_key(df.dropna(subset=key), key, ["loaded_at", *tiebreakers])


def sales_facts_deduplicated(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Write the sales facts deduplicated by primary key, and quarantine superseded source rows."""
    sources = Sources.at(spark, source)
    (lines, superseded_lines), (headers, superseded_headers) = run_concurrently(
        spark,
        lambda: split_latest_records(sources["src_lineitem"], LINE_KEY),
        lambda: split_latest_records(sources["src_orders"], HEADER_KEY),
    )
    with Warehouse(spark, target).run() as warehouse:
        facts, _, _ = warehouse.overwrite_all(
            (DEDUPLICATED_FACTS, build_fact_rows(lines, headers)),
            (SUPERSEDED_LINES, superseded_lines),
            (SUPERSEDED_HEADERS, superseded_headers),
        )
    return facts


def line_files_load(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Load the depots' delimited line records, and return every record with its outcome.

    Valid records go to a typed table and malformed ones are quarantined. Record ids already in
    a table are skipped, so rerunning or resuming the load is idempotent.
    """
    records = Sources.at(spark, source)["landing_lineitem"]
    parsed = materialize(parse_records(records, "raw_text", LINE_SCHEMA, LINE_KEY))
    with Warehouse(spark, target).run() as warehouse:

        def append_new_records(spec: TableSpec, df: DataFrame) -> DataFrame:
            table = warehouse.table(spec)
            table.append(
                df.join(table.read(), "record_id", "anti") if table.exists() else df
            )
            return table.read()

        stored_records = run_concurrently(
            spark,
            lambda: append_new_records(
                ACCEPTED_RECORDS, parsed.filter("reject_reason IS NULL")
            ),
            lambda: append_new_records(
                REJECTED_RECORDS, parsed.filter("reject_reason IS NOT NULL")
            ),
        )
    return union_all(stored_records).select("record_id", "reject_reason", *LINE_SCHEMA)
