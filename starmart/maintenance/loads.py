"""Incremental sales fact loads by arrival time, handling late-arriving lines and headers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import TOTAL_TYPE, count_rows, total
from starmart.operators.frames import prepare_for_skew_join, union_all
from starmart.plans.facts import FACT_HEADER, HAS_LINE_KEY, build_fact_rows
from starmart.plans.model import SALES_FACTS
from starmart.session import run_concurrently, temporary_table
from starmart.sources.arrivals import ArrivalLog
from starmart.sources.extracts import LINE_SCHEMA, Extracts, Sources
from starmart.sources.specs import Layout, TableSpec
from starmart.sources.tables import Batch
from starmart.sources.warehouse import Warehouse

LOAD_COLUMNS = {"load_number": "int"}
LOADED_HEADERS = TableSpec("loaded_headers", FACT_HEADER | LOAD_COLUMNS)
# Each load appends the lines matched to a header for the first time, plus all lines still waiting.
LOADED_LINES = TableSpec(
    "loaded_lines",
    LINE_SCHEMA | LOAD_COLUMNS | {"is_waiting": "boolean"},
    layout=Layout("waiting", "is_waiting"),
)
MATCHED, WAITING = [0], [1]

LOAD_LOG = TableSpec(
    "load_log",
    {
        "load_number": "int",
        "lines_read": "bigint",
        "headers_read": "bigint",
        "facts_appended": "bigint",
        "net_sales_appended": TOTAL_TYPE,
        "lines_waiting": "bigint",
    },
    primary_key=("load_number",),
)


def append_load(
    warehouse: Warehouse, load_number: int, lines: DataFrame, headers: DataFrame
) -> None:
    """Append the fact rows produced by newly arrived lines and headers as load `load_number`.

    Lines without a header are carried over to the next load. Matched lines are also retained,
    because a resent header joins to them again and produces additional fact rows. Appends are
    idempotent per table and the log is written last, so an interrupted load can be safely rerun.
    """
    batch = Batch("append_load", load_number)
    loaded_headers, loaded_lines, facts, load_log = (
        warehouse.table(spec).create_if_absent()
        for spec in (LOADED_HEADERS, LOADED_LINES, SALES_FACTS, LOAD_LOG)
    )
    if load_log.has_taken(batch):
        return
    if load_number > 1 and not load_log.has_taken(Batch(batch.writer, load_number - 1)):
        raise ValueError(
            f"load {load_number - 1} must finish before load {load_number}"
        )
    if facts.last_commit().folders and not facts.has_taken(Batch(batch.writer, 1)):
        raise ValueError(f"{facts.path} was not written by these loads")

    def add_load_number(df: DataFrame) -> DataFrame:
        return df.withColumn("load_number", F.lit(load_number))

    loaded_headers.append(
        add_load_number(headers.filter("o_orderkey IS NOT NULL")), batch
    )
    all_headers = loaded_headers.read()
    is_prior_load = F.col("load_number") < load_number
    backlog = (
        loaded_lines.read(WAITING)
        .filter(f"load_number = {load_number - 1}")
        .select(*LINE_SCHEMA)
    )
    unmatched = lines.filter(HAS_LINE_KEY).select(*LINE_SCHEMA).unionByName(backlog)
    joined = unmatched.join(
        _distinct_order_keys(all_headers), F.expr("l_orderkey = o_orderkey"), "left"
    )
    flagged_lines = add_load_number(
        joined.selectExpr("*", "o_orderkey IS NULL AS is_waiting")
    )
    prior_order_keys = _distinct_order_keys(all_headers.filter(is_prior_load))
    resent_headers = all_headers.filter(~is_prior_load).join(
        prior_order_keys, "o_orderkey", "left_semi"
    )

    with temporary_table(resent_headers) as resent_headers:
        fanout_facts = build_fact_rows(
            loaded_lines.read(MATCHED).filter(is_prior_load), resent_headers
        )
        with temporary_table(
            build_fact_rows(unmatched, all_headers).union(fanout_facts)
        ) as new_facts:
            run_concurrently(
                warehouse.spark,
                lambda: facts.append(new_facts, batch),
                lambda: loaded_lines.append(flagged_lines, batch),
            )
            metrics = _compute_load_metrics(
                lines_read=lines.select(),
                headers_read=headers.select(),
                facts_appended=new_facts.select("net_sales"),
                lines_waiting=loaded_lines.read(WAITING)
                .filter(~is_prior_load)
                .select(),
            )
            load_log.append(add_load_number(metrics), batch)


def _distinct_order_keys(headers: DataFrame) -> DataFrame:
    return prepare_for_skew_join(headers.select("o_orderkey").distinct())


def _compute_load_metrics(**frames: DataFrame) -> DataFrame:
    """Return one row with total net sales and each DataFrame's row count, named by its keyword."""
    tagged = union_all(
        df.withColumn("kind", F.lit(metric)) for metric, df in frames.items()
    )
    return tagged.select(
        total("net_sales").alias("net_sales_appended"),
        *(count_rows(f"kind = '{metric}'").alias(metric) for metric in frames),
    )


def sales_facts_append_loads(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    cutoffs: Sequence[date] = (date(1996, 1, 1), date(1998, 1, 1)),
) -> DataFrame:
    """Load the sales fact table in batches split by arrival time, and return the load log.

    Subsequent runs append loads for newly arrived rows. New cutoffs or rows that fall within an
    already recorded load are rejected.
    """
    arrivals = Sources.at(spark, source).open("src_lineitem", "src_orders")
    with Warehouse(spark, target).run() as warehouse:
        loads = ArrivalLog(warehouse, LOAD_LOG.name, arrivals).loads(cutoffs)
        for load_number, (lines, headers) in enumerate(loads, 1):
            append_load(warehouse, load_number, lines, headers)
    return warehouse.read(LOAD_LOG)
