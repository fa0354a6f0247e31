"""Sales facts linked by surrogate key to the SCD Type 2 customer version valid at order time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import coalesce_unknown_key
from starmart.maintenance.history import (
    CUSTOMER_STATES,
    CUSTOMERS_HISTORY,
    customer_versions,
)
from starmart.maintenance.members import DEFAULT_BUCKETS, assign_surrogate_keys
from starmart.operators.frames import prepare_for_skew_join
from starmart.operators.history import as_first_states, value_as_of
from starmart.operators.members import add_unknown_member
from starmart.plans.model import CUSTOMERS_DIM, SALES_FACTS, UNKNOWN_LABELS
from starmart.plans.star import StagedStar
from starmart.session import materialize_as_parquet
from starmart.sources.arrivals import ArrivalLog
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.specs import Layout, TableSpec
from starmart.sources.tables import Batch
from starmart.sources.warehouse import Warehouse

VERSION_KEY_COLUMN = "customer_version_key"
ORDER_DAY_COLUMNS = ["customer_key", "order_date_key"]

CUSTOMER_VERSIONS = TableSpec(
    name="customer_versions_dim",
    description="Each version of each customer under a surrogate key, and the unknown member",
    columns={VERSION_KEY_COLUMN: "bigint", **CUSTOMERS_HISTORY.columns},
    required=(VERSION_KEY_COLUMN, "key"),
    primary_key=(VERSION_KEY_COLUMN,),
)
VERSIONED_FACTS = replace(
    SALES_FACTS,
    name="versioned_sales_facts",
    columns={
        **SALES_FACTS.columns,
        VERSION_KEY_COLUMN: "bigint",
        "pointed_in_load": "int",
    },
    foreign_keys={
        **SALES_FACTS.foreign_keys,
        VERSION_KEY_COLUMN: CUSTOMER_VERSIONS.name,
    },
)
# A late-arriving change can remove a version. Its surrogate key stays here so it is never reused.
VERSION_KEY_MAP = TableSpec(
    "customer_version_key_map",
    {
        "key": "bigint",
        "start": "timestamp_ntz",
        "first_load": "int",
        "surrogate_key": "bigint",
    },
    primary_key=("key", "start"),
)
START = "coalesce(valid_from, TIMESTAMP_NTZ'0001-01-01') AS start"


class VersionedStar:
    """Stored customer versions and facts. Every load step is safe to retry after a failure."""

    def __init__(
        self, warehouse: Warehouse, sources: Sources, num_buckets: int
    ) -> None:
        self._sources = sources
        states_spec = replace(
            CUSTOMER_STATES,
            name="customer_version_states",
            layout=Layout.hashed("c_custkey", num_buckets),
        )
        self._states = warehouse.table(states_spec)
        self._states.create_if_absent(lambda: as_first_states(sources["src_customer"]))
        self._key_map = warehouse.table(VERSION_KEY_MAP).create_if_absent()
        self.versions = warehouse.table(
            replace(CUSTOMER_VERSIONS, layout=Layout.hashed("key", num_buckets))
        )
        self.facts = warehouse.table(VERSIONED_FACTS).create_if_absent()

    def load(self, load_number: int, changes: DataFrame) -> None:
        """Ingest customer changes. Load 1 writes all facts; later loads rekey affected facts."""
        batch = Batch(VERSIONED_FACTS.name, load_number)
        if self.facts.has_taken(batch):
            return
        self._states.append(changes, batch)
        if load_number == 1:
            self._store_all(batch)
        else:
            self._revise(
                materialize_as_parquet(changes.select("c_custkey").distinct()), batch
            )

    def _store_all(self, batch: Batch) -> None:
        keyed_versions = self._keyed_versions(self._states.read(), batch.number)
        members = add_unknown_member(keyed_versions, UNKNOWN_LABELS[CUSTOMERS_DIM.name])
        versions = self.versions.overwrite(
            members.withColumn(
                VERSION_KEY_COLUMN, coalesce_unknown_key(VERSION_KEY_COLUMN)
            )
        )
        facts = StagedStar(self._sources).sales_facts
        version_keys = _lookup_version_keys(
            facts.select(*ORDER_DAY_COLUMNS), versions, batch.number
        )
        self.facts.append(
            facts.join(prepare_for_skew_join(version_keys), ORDER_DAY_COLUMNS), batch
        )

    def _revise(self, customer_keys: DataFrame, batch: Batch) -> None:
        states = self._states.read(self._states.partitions_of(customer_keys))
        affected_states = states.join(customer_keys, "c_custkey", "left_semi")
        versions = self._keyed_versions(affected_states, batch.number)
        self.versions.merge(customer_keys.toDF("key"), versions)

        facts = self.facts.read().join(
            customer_keys.toDF("customer_key"), "customer_key", "left_semi"
        )
        order_days = facts.select(
            *ORDER_DAY_COLUMNS, F.col(VERSION_KEY_COLUMN).alias("old_pointer")
        )
        changed_keys = materialize_as_parquet(
            _lookup_version_keys(order_days, versions, batch.number).filter(
                f"{VERSION_KEY_COLUMN} <> old_pointer"
            )
        )
        rekeyed_facts = facts.select(*SALES_FACTS.columns).join(
            changed_keys, ORDER_DAY_COLUMNS
        )
        partitions = self.facts.partitions_of(rekeyed_facts)
        unchanged_facts = self.facts.read(partitions).join(
            changed_keys, ORDER_DAY_COLUMNS, "left_anti"
        )
        merged_facts = unchanged_facts.unionByName(rekeyed_facts.drop("old_pointer"))
        self.facts.overwrite_partitions(merged_facts, partitions, batch)

    def _keyed_versions(self, states: DataFrame, load_number: int) -> DataFrame:
        geography = self._sources.open("src_nation", "src_region")
        versions = materialize_as_parquet(
            customer_versions(states, *geography).selectExpr("*", START)
        )
        natural_key_cols = list(VERSION_KEY_MAP.primary_key)
        assign_surrogate_keys(
            self._key_map, versions.select(*natural_key_cols), load_number
        )
        key_map = self._key_map.read().select(
            *natural_key_cols, F.col("surrogate_key").alias(VERSION_KEY_COLUMN)
        )
        return versions.join(key_map, natural_key_cols)


def _lookup_version_keys(
    order_days: DataFrame, versions: DataFrame, load_number: int
) -> DataFrame:
    version_keys = value_as_of(
        order_days.distinct(), versions, *ORDER_DAY_COLUMNS, VERSION_KEY_COLUMN
    )
    return version_keys.withColumns(
        {
            VERSION_KEY_COLUMN: coalesce_unknown_key(VERSION_KEY_COLUMN),
            "pointed_in_load": F.lit(load_number),
        }
    )


def versioned_star_load(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    cutoffs: Sequence[date] = (date(1997, 1, 1),),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Load customer changes by arrival time, linking facts to the version valid on the order date.

    Returns every fact with its customer version and a flag for facts rekeyed after the first load.
    """
    sources = Sources.at(spark, source)
    with Warehouse(spark, target).run() as warehouse:
        star = VersionedStar(warehouse, sources, buckets)
        arrival_log = ArrivalLog(
            warehouse, VERSIONED_FACTS.name, [sources["cdc_customer"]]
        )
        for load_number, (changes,) in enumerate(arrival_log.loads(cutoffs), 1):
            star.load(load_number, changes)
    versions = star.versions.read().select(
        VERSION_KEY_COLUMN, "version", "valid_from", "nation"
    )
    return (
        star.facts.read()
        .join(versions, VERSION_KEY_COLUMN, "left")
        .selectExpr(
            *SALES_FACTS.primary_key,
            *ORDER_DAY_COLUMNS,
            "net_sales",
            VERSION_KEY_COLUMN,
            "pointed_in_load > 1 AS is_repointed",
            *versions.columns[1:],
        )
    )
