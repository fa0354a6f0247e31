"""Schemas and readers for the order system's extracts and CDC feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import MONEY_TYPE
from starmart.session import (
    EXTRACT_DEFAULTS,
    apply_defaults,
    run_concurrently,
    configure_shuffle_partitions,
)
from starmart.sources.specs import conform_to_schema

REGION_SCHEMA = {"r_regionkey": "bigint", "r_name": "string"}
NATION_SCHEMA = {"n_nationkey": "bigint", "n_name": "string", "n_regionkey": "bigint"}
CUSTOMER_SCHEMA = {
    "c_custkey": "bigint",
    "c_name": "string",
    "c_address": "string",
    "c_nationkey": "bigint",
    "c_phone": "string",
    "c_acctbal": MONEY_TYPE,
    "c_mktsegment": "string",
}
PART_SCHEMA = {
    "p_partkey": "bigint",
    "p_name": "string",
    "p_mfgr": "string",
    "p_brand": "string",
    "p_type": "string",
    "p_size": "int",
    "p_container": "string",
    "p_retailprice": MONEY_TYPE,
}
HEADER_SCHEMA = {
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_orderdate": "date",
    "o_totalprice": MONEY_TYPE,
    "o_orderpriority": "string",
}
LINE_SCHEMA = {
    "l_orderkey": "bigint",
    "l_linenumber": "int",
    "l_partkey": "bigint",
    "l_quantity": MONEY_TYPE,
    "l_extendedprice": MONEY_TYPE,
    "l_discount": MONEY_TYPE,
    "l_tax": MONEY_TYPE,
    "l_returnflag": "string",
    "l_linestatus": "string",
    "l_shipdate": "date",
    "l_commitdate": "date",
    "l_receiptdate": "date",
}
LINE_TEXT_FIELDS = {"l_shipmode": "string", "l_comment": "string"}
INGESTION_FIELDS = {"loaded_at": "timestamp_ntz"}
CDC_FIELDS = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp_ntz",
    **INGESTION_FIELDS,
}

EXTRACT_SCHEMAS = {
    "src_region": REGION_SCHEMA,
    "src_nation": NATION_SCHEMA,
    "src_customer": CUSTOMER_SCHEMA,
    "src_part": PART_SCHEMA,
    "src_orders": HEADER_SCHEMA | INGESTION_FIELDS,
    "src_lineitem": LINE_SCHEMA | LINE_TEXT_FIELDS | INGESTION_FIELDS,
}
SCHEMAS = {
    **EXTRACT_SCHEMAS,
    "cdc_customer": CDC_FIELDS | CUSTOMER_SCHEMA,
    "cdc_part": CDC_FIELDS | PART_SCHEMA,
    "cdc_orders": CDC_FIELDS | HEADER_SCHEMA,
    "cdc_lineitem": CDC_FIELDS | LINE_SCHEMA | LINE_TEXT_FIELDS,
    "landing_lineitem": {
        "record_id": "bigint",
        "file_name": "string",
        "raw_text": "string",
    },
}

HEADER_KEY = ("o_orderkey",)
LINE_KEY = ("l_orderkey", "l_linenumber")

# Maps each extract that has a CDC feed to (feed name, primary key columns).
CDC_FEEDS = {
    "src_customer": ("cdc_customer", ("c_custkey",)),
    "src_part": ("cdc_part", ("p_partkey",)),
    "src_orders": ("cdc_orders", HEADER_KEY),
    "src_lineitem": ("cdc_lineitem", LINE_KEY),
}


def read_parquet(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the file or directory `<location>/<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read the catalog table or view `<namespace>.<name>` without enforcing a schema."""
    return spark.table(f"{namespace}.{name}")


class Sources:
    """Source tables by name, each loaded lazily through `reader` on first access.

    Loading a table fails if it is missing a declared column.
    """

    def __init__(self, spark: SparkSession, reader: Callable[[str], DataFrame]) -> None:
        apply_defaults(spark, EXTRACT_DEFAULTS)
        self.spark = spark
        self._read = reader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, source: Extracts) -> Sources:
        """Create sources from a directory of `<name>.parquet` tables, or return a `Sources` as is."""
        if isinstance(source, Sources):
            return source

        def read_source(name: str) -> DataFrame:
            df = read_parquet(spark, source, name)
            configure_shuffle_partitions(
                spark, df._jdf.queryExecution().analyzed().stats().sizeInBytes()
            )
            return df

        return cls(spark, read_source)

    @classmethod
    def from_tpch(
        cls, spark: SparkSession, reader: Callable[[str], DataFrame]
    ) -> Sources:
        """Read the six extracts from standard TPC-H tables, which have no prefix or `loaded_at`."""

        def read_extract(name: str) -> DataFrame:
            return reader(name.removeprefix("src_")).withColumn(
                "loaded_at", F.lit(None)
            )

        return cls(spark, read_extract)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._read(name), SCHEMAS[name])
        return self._opened[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Load the named tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )


# A job's source tables, given as an existing `Sources` instance or a directory path.
Extracts = Sources | str
