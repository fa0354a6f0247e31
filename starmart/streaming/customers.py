"""Maintain the customer dimensions from a CDC stream whose events may arrive out of order."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmart.maintenance.history import (
    CUSTOMER_STATES,
    CUSTOMERS_HISTORY,
    customer_versions,
)
from starmart.maintenance.members import DEFAULT_BUCKETS, Type1Dimension
from starmart.operators.frames import prepare_for_skew_join
from starmart.operators.history import as_first_states
from starmart.plans.dimensions import describe_customers
from starmart.plans.model import CUSTOMERS_DIM
from starmart.plans.star import DerivedStar
from starmart.session import run_concurrently
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.specs import Layout
from starmart.sources.tables import Batch
from starmart.sources.warehouse import Warehouse
from starmart.streaming.feeds import DEFAULT_SLICES, Feeds, build_checkpointed_writer


def customers_dim_writer(
    warehouse: Warehouse,
    changes_df: DataFrame,
    sources: Sources,
    num_buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Build a writer that merges changes into the SCD Type 1 dimension, seeded from extracts."""
    enrich_customers = partial(
        describe_customers, nations=sources["src_nation"], regions=sources["src_region"]
    )
    dimension = Type1Dimension(warehouse, CUSTOMERS_DIM, enrich_customers, num_buckets)
    dimension.members.create_if_absent(lambda: DerivedStar(sources).customers_dim)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        dimension.merge(batch_df, "c_custkey")
        warehouse.discard_superseded()

    return build_checkpointed_writer(
        changes_df, warehouse, CUSTOMERS_DIM.name
    ).foreachBatch(merge_batch)


def customers_history_writer(
    warehouse: Warehouse,
    changes_df: DataFrame,
    sources: Sources,
    num_buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Build a writer that merges changes into the SCD Type 2 dimension, seeded from extracts.

    Each micro-batch rebuilds versions for only the affected customers, from their full history.
    """
    geography_dfs = sources["src_nation"], sources["src_region"]
    states = warehouse.table(
        replace(CUSTOMER_STATES, layout=Layout.hashed("c_custkey", num_buckets))
    )
    history = warehouse.table(
        replace(CUSTOMERS_HISTORY, layout=Layout.hashed("key", num_buckets))
    )
    initial_states_df = as_first_states(sources["src_customer"])
    run_concurrently(
        warehouse.spark,
        lambda: states.create_if_absent(lambda: initial_states_df),
        lambda: history.create_if_absent(
            lambda: customer_versions(initial_states_df, *geography_dfs)
        ),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = prepare_for_skew_join(batch_df.select("c_custkey").distinct())
        existing_df = states.read(states.partitions_of(batch_df)).join(
            keys_df, "c_custkey", "left_semi"
        )
        versions_df = customer_versions(
            existing_df.unionByName(batch_df), *geography_dfs
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: states.append(batch_df, Batch(CUSTOMERS_HISTORY.name, batch_id)),
            lambda: history.merge(keys_df.toDF("key"), versions_df),
        )
        warehouse.discard_superseded()

    tracked_df = changes_df.select(*CUSTOMER_STATES.columns)
    return build_checkpointed_writer(
        tracked_df, warehouse, CUSTOMERS_HISTORY.name
    ).foreachBatch(merge_batch)


def stream_customers_dim(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    inbox: str | None = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream the customer CDC feed into the SCD Type 1 dimension and return the table."""
    sources = Sources.at(spark, source)
    with Warehouse(spark, target).run() as warehouse:
        feeds = Feeds(warehouse, CUSTOMERS_DIM.name, inbox, "cdc_customer")
        writer = customers_dim_writer(warehouse, *feeds.streams(), sources)
        feeds.catch_up(writer, sources, slices)
    return warehouse.read(CUSTOMERS_DIM)


def stream_customers_history(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    inbox: str | None = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream the customer CDC feed into the SCD Type 2 dimension and return the table."""
    sources = Sources.at(spark, source)
    with Warehouse(spark, target).run() as warehouse:
        feeds = Feeds(warehouse, CUSTOMERS_HISTORY.name, inbox, "cdc_customer")
        writer = customers_history_writer(warehouse, *feeds.streams(), sources)
        feeds.catch_up(writer, sources, slices)
    return warehouse.read(CUSTOMERS_HISTORY)
