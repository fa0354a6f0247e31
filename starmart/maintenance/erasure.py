"""Customer erasure: delete customers and reassign their sales to the unknown member."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY, all_keys_known
from starmart.functions.measures import count_rows, total
from starmart.maintenance.history import (
    CUSTOMERS_HISTORY,
    all_states,
    customer_versions,
)
from starmart.operators.calendars import Calendar
from starmart.operators.changes import IS_PRESENT, get_latest_changes
from starmart.operators.frames import split_by_bloom_filter, union_all, bloom_semi_join
from starmart.operators.snapshots import sum_by_grain
from starmart.plans.model import (
    CUSTOMERS_DIM,
    DEFAULT_CALENDAR,
    FACT_TABLES,
    SALES_FACTS,
    SNAPSHOT_MEASURES,
    TABLES,
)
from starmart.plans.stages import build_if_absent
from starmart.session import run_concurrently, materialize_as_parquet, settings
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.specs import TableSpec
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse

CUSTOMER_TABLES = (CUSTOMERS_DIM, CUSTOMERS_HISTORY, *FACT_TABLES)


class ErasureIncompleteWarning(UserWarning):
    """Erased customers' rows may remain in folders that the erasure is not allowed to delete."""


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Remove the given customer keys from `CUSTOMER_TABLES`, using a single merge per table.

    Only partitions containing these customers are rewritten, so a rerun is a no-op. Superseded
    table versions written by this job are deleted. Versions from earlier jobs, and any other tables
    in the target, are left for the owner to clean up and listed in an `ErasureIncompleteWarning`.
    """
    erasures = (
        partial(_erase_from_table, warehouse.table(spec), customers)
        for spec in CUSTOMER_TABLES
    )
    # Tasks that copy existing rows also sort them, so cap their input at the shuffle partition size.
    partition_size = warehouse.spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    with settings(
        warehouse.spark, {"spark.sql.files.maxPartitionBytes": partition_size}
    ):
        run_concurrently(warehouse.spark, *erasures)
    warehouse.discard_superseded(earlier_states=0)
    known_tables = {spec.name for spec in (*TABLES, CUSTOMERS_HISTORY)}
    other_paths = [
        f"{warehouse.location}/{name}"
        for name in warehouse.names()
        if name not in known_tables
    ]
    if remaining := [*warehouse.unused_folders(), *other_paths]:
        message = f"delete or rebuild these folders to finish the erasure: {', '.join(remaining)}"
        warnings.warn(message, ErasureIncompleteWarning, stacklevel=2)


def _customer_column(spec: TableSpec) -> str:
    return "customer_key" if spec in FACT_TABLES else "key"


def _erase_from_table(table: Table, customers: DataFrame) -> None:
    """Anonymize or delete the customers' rows, copying all other rows without a shuffle."""
    key_col = _customer_column(table.spec)
    erased_keys = customers.toDF(key_col).filter(all_keys_known(key_col))
    partitions = table.partitions_of(bloom_semi_join(table.read(), erased_keys))
    if not partitions:
        return
    existing = table.read(partitions)
    anonymized = bloom_semi_join(existing, erased_keys).withColumn(
        key_col, F.lit(UNKNOWN_KEY)
    )
    if table.spec == SALES_FACTS:
        table.merge(erased_keys, anonymized, partitions)
    elif table.spec in FACT_TABLES:
        unknown_rows = existing.filter(~all_keys_known(key_col)).unionByName(anonymized)
        aggregated = sum_by_grain(
            unknown_rows, table.spec.primary_key, SNAPSHOT_MEASURES
        )
        unknown_key = table.spark.range(UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1)
        table.merge(erased_keys.union(unknown_key), aggregated, partitions)
    else:
        table.merge(erased_keys, existing.limit(0), partitions)


def customer_erasure(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    keys: Sequence[int] = (),
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Erase the customers in `keys`, defaulting to those whose latest change is a delete.

    Returns each table's row counts before and after, and the sales now under the unknown member.
    """
    sources = Sources.at(spark, source)
    if keys:
        keys_to_erase = spark.createDataFrame([(key,) for key in keys], "key bigint")
    else:
        latest_changes = get_latest_changes(sources["cdc_customer"], ["c_custkey"])
        keys_to_erase = latest_changes.filter(f"NOT {IS_PRESENT}").selectExpr(
            "c_custkey AS key"
        )
    customers = materialize_as_parquet(
        keys_to_erase.filter(all_keys_known("key")).distinct()
    )

    def build_history() -> DataFrame:
        geography = sources.open("src_nation", "src_region")
        return customer_versions(all_states(sources, "src_customer"), *geography)

    warehouse = Warehouse(spark, target)
    build_if_absent(warehouse, sources, calendar)
    with warehouse.run():
        warehouse.table(CUSTOMERS_HISTORY).create_if_absent(build_history)
        counts = (
            _summarize_before_erasure(warehouse, spec, customers)
            for spec in CUSTOMER_TABLES
        )
        before = materialize_as_parquet(union_all(counts))
        erase_customers(warehouse, customers)
    after = union_all(
        _summarize_after_erasure(warehouse, spec) for spec in CUSTOMER_TABLES
    )
    return before.join(after, "table_name")


def _summarize_before_erasure(
    warehouse: Warehouse, spec: TableSpec, customers: DataFrame
) -> DataFrame:
    key_col = _customer_column(spec)
    candidates, unaffected = split_by_bloom_filter(
        warehouse.read(spec), customers.toDF(key_col)
    )
    joined = candidates.join(
        customers.toDF("erased"), F.col(key_col) == F.col("erased"), "left"
    )
    return union_all([joined, unaffected]).select(
        F.lit(spec.name).alias("table_name"),
        count_rows().alias("rows_before"),
        F.count("erased").alias("rows_affected"),
    )


def _summarize_after_erasure(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    is_unknown = f"{_customer_column(spec)} = {UNKNOWN_KEY}"
    sales_metrics = [
        total("net_sales", where=is_unknown).alias("unknown_net_sales"),
        total("net_sales").alias("net_sales"),
    ]
    return warehouse.read(spec).select(
        F.lit(spec.name).alias("table_name"),
        count_rows().alias("rows_after"),
        count_rows(is_unknown).alias("unknown_rows"),
        *(sales_metrics if spec in FACT_TABLES else []),
    )
