"""SCD Type 1 dimension maintenance: upserts, late-arriving members and surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_KEY
from starmart.operators.changes import (
    CHANGE_ORDER,
    IS_PRESENT,
    get_latest_changes,
    split_by_arrival,
)
from starmart.operators.ordered import add_window_columns, assign_range_slices
from starmart.plans.dimensions import describe_customers, describe_parts
from starmart.plans.model import CUSTOMERS_DIM, PARTS_DIM
from starmart.plans.star import DerivedStar
from starmart.session import run_concurrently, temporary_table
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.specs import Layout, TableSpec
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse

# Number of independently rewritable hash buckets in a merged dimension. Aim for about 1 GB each.
DEFAULT_BUCKETS = 4

PENDING = "pending"
CUSTOMERS_WITH_PENDING = replace(
    CUSTOMERS_DIM,
    name="customers_dim_with_pending",
    columns={**CUSTOMERS_DIM.columns, "member_status": "string"},
    layout=Layout("is_late", f"member_status IN ('{PENDING}', 'completed')"),
)
LATE_MEMBER_PARTITIONS = [1]

CUSTOMER_KEY_MAP = TableSpec(
    "customer_key_map",
    {"source_key": "bigint", "first_load": "int", "surrogate_key": "bigint"},
    required=("source_key", "first_load", "surrogate_key"),
    primary_key=("source_key",),
)


class Type1Dimension:
    """An SCD Type 1 dimension table that accepts out-of-order CDC batches.

    A ledger table tracks the latest change per key, including deletes, so a late-arriving older
    change cannot overwrite a newer one or restore a deleted member.
    `transform` maps source rows to dimension members and may filter rows out.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        transform: Callable[[DataFrame], DataFrame],
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        layout = Layout.hashed("key", buckets)
        ledger_spec = TableSpec(
            f"{spec.name}_last_changes",
            {"key": "bigint", "changed_at": "timestamp_ntz", "change_id": "bigint"},
            primary_key=("key",),
            layout=layout,
        )
        self.members = warehouse.table(replace(spec, layout=layout))
        self.ledger = warehouse.table(ledger_spec).create_if_absent()
        self._describe = transform

    def merge(self, changes: DataFrame, source_key: str) -> None:
        """Merge a CDC batch. Changes matching the ledger are reapplied, so retries are safe."""
        sequence_expr = f"struct({', '.join(CHANGE_ORDER)})"
        buckets = self.ledger.partitions_of(
            changes.withColumnRenamed(source_key, "key")
        )
        last_applied = self.ledger.read(buckets).selectExpr(
            "key", f"{sequence_expr} AS decided"
        )
        with temporary_table(
            get_latest_changes(changes, [source_key])
            .join(last_applied.withColumnRenamed("key", source_key), source_key, "left")
            .filter(f"decided IS NULL OR {sequence_expr} >= decided")
        ) as latest_changes:
            ledger_entries = latest_changes.withColumnRenamed(source_key, "key")
            keys = ledger_entries.select("key")
            run_concurrently(
                changes.sparkSession,
                lambda: self.members.merge(
                    keys, self._describe(latest_changes.filter(IS_PRESENT))
                ),
                lambda: self.ledger.merge(keys, ledger_entries, buckets),
            )


def parts_dim_upsert(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    cutoffs: Sequence[date] = (date(1995, 1, 1), date(1997, 1, 1)),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge the part CDC feed into the dimension table, in batches split by arrival time.

    Returns the dimension with the timestamp of each member's latest change.
    """
    sources = Sources.at(spark, source)
    with Warehouse(spark, target).run() as warehouse:
        dimension = Type1Dimension(warehouse, PARTS_DIM, describe_parts, buckets)
        dimension.members.create_if_absent(lambda: DerivedStar(sources).parts_dim)
        for batch in split_by_arrival(sources["cdc_part"], cutoffs):
            dimension.merge(batch, "p_partkey")
    change_times = dimension.ledger.read().selectExpr(
        "key", "changed_at AS last_changed_at"
    )
    return dimension.members.read().join(change_times, "key", "left")


def build_pending_members(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build a placeholder member for each customer key in `facts` missing from the dimension."""
    customer_keys = facts.selectExpr("customer_key AS key").distinct()
    placeholders = (
        f"'{PENDING}' AS {name}"
        for name in CUSTOMERS_WITH_PENDING.columns
        if name != "key"
    )
    return customer_keys.join(dimension, "key", "left_anti").selectExpr(
        "key", *placeholders
    )


def resolve_pending_members(
    dimension: DataFrame, changes: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Complete the pending members whose latest change is an upsert with a nation and region."""
    pending = dimension.filter(f"member_status = '{PENDING}'")
    upserts = get_latest_changes(changes, ["c_custkey"]).filter(IS_PRESENT)
    resolved = describe_customers(upserts, nations, regions).join(
        pending, "key", "left_semi"
    )
    return resolved.withColumn("member_status", F.lit("completed"))


def customers_dim_pending_members(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Add placeholders for customers found only in the facts, then complete them from the feed.

    Late-arriving members have their own partition, so completing them rewrites no other members.
    """
    sources = Sources.at(spark, source)
    star = DerivedStar(sources)
    status = F.expr(f"IF(key = {UNKNOWN_KEY}, 'unknown', 'known')")
    with Warehouse(spark, target).run() as warehouse:
        table = warehouse.table(CUSTOMERS_WITH_PENDING)
        table.create_if_absent(
            lambda: star.customers_dim.withColumn("member_status", status)
        )
        table.append(build_pending_members(star.sales_facts, table.read()))
        completed = resolve_pending_members(
            table.read(LATE_MEMBER_PARTITIONS),
            sources["cdc_customer"],
            sources["src_nation"],
            sources["src_region"],
        )
        table.merge(completed.select("key"), completed, LATE_MEMBER_PARTITIONS)
    return table.read()


def assign_surrogate_keys(key_map: Table, source_keys: DataFrame, load: int) -> None:
    """Append sequential, gapless surrogate keys for source keys that are not yet in the map.

    `source_keys` must contain the map's primary key columns, in order and without nulls.
    """
    existing = key_map.read()
    key_cols = list(key_map.spec.primary_key)
    new_keys = (
        source_keys.toDF(*key_cols).distinct().join(existing, key_cols, "left_anti")
    )
    numbered = add_window_columns(
        assign_range_slices(new_keys, key_cols), [], key_cols, running={"position": "1"}
    )
    max_surrogate_key = existing.selectExpr("coalesce(max(surrogate_key), 0)").scalar()
    key_map.append(
        numbered.withColumns(
            {
                "first_load": F.lit(load),
                "surrogate_key": F.col("position") + max_surrogate_key,
            }
        )
    )


def customer_surrogate_keys(
    spark: SparkSession, source: Extracts, target: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to customers in the extract, then to new ones in the feed."""
    sources = Sources.at(spark, source)
    with Warehouse(spark, target).run() as warehouse:
        key_map = warehouse.table(CUSTOMER_KEY_MAP).create_if_absent()
        assign_surrogate_keys(
            key_map, sources["src_customer"].select("c_custkey"), load=1
        )
        initial_load = key_map.read().filter("first_load = 1")
        cdc_keys = sources["cdc_customer"].filter(IS_PRESENT).select("c_custkey")
        assign_surrogate_keys(key_map, cdc_keys, load=2)
    initial_keys = initial_load.selectExpr(
        "source_key", "surrogate_key AS key_after_load_1"
    )
    return (
        key_map.read()
        .join(initial_keys, "source_key", "left")
        .selectExpr(
            "source_key AS customer_key",
            "first_load",
            "key_after_load_1",
            "surrogate_key",
        )
    )
