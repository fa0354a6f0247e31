"""Tests for query plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from starmart.operators.changes import apply_changes
from starmart.operators.components import build_edges_by_shared_key
from starmart.plans import jobs
from starmart.plans.star import DerivedStar
from starmart.quality import checks
from starmart.quality.quarantine import dropped_lines
from starmart.quality.reconciliation import layer_reconciliation
from starmart.reports.customers import top_customers_per_nation
from starmart.reports.fulfillment import order_fulfillment_snapshot
from starmart.reports.parts import return_rates
from starmart.reports.periods import sales_year_over_year
from starmart.reports.sales import sales_by_calendar_day, sales_by_region
from starmart.session import materialize, new_scratch_path, settings
from starmart.sources.extracts import Sources
from tests.support import get_data_folder, get_physical_plan, watching_writes


@pytest.fixture
def run_plan(spark, like_a_cluster):
    """Lower AQE skew thresholds and yield a function that runs a DataFrame and returns its plan."""

    def execute_and_get_plan(df: DataFrame) -> str:
        df.collect()
        return get_physical_plan(df)

    conf_overrides = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf_overrides):
        yield execute_and_get_plan


@pytest.fixture(scope="module")
def skewed(spark) -> Sources:
    """Return sources in which one order has about half of all line items."""
    sources = Sources.at(spark, get_data_folder("sf0.01"))
    lines_df = sources["src_lineitem"]
    skewed_df = lines_df.selectExpr(
        "IF(l_linenumber < 3, 0, l_orderkey) AS l_orderkey", *lines_df.columns[1:]
    )
    return sources.replacing(src_lineitem=materialize(skewed_df.repartition(8)))


@pytest.mark.parametrize(
    "build",
    [
        lambda s: DerivedStar(s).sales_facts,
        lambda s: order_fulfillment_snapshot(s.spark, s),
        lambda s: dropped_lines(s["src_lineitem"], s["src_orders"]),
        lambda s: apply_changes(s["src_lineitem"], s["cdc_lineitem"], ["l_orderkey"]),
        lambda s: build_edges_by_shared_key(
            s["src_lineitem"], "loaded_at", ["l_orderkey"]
        ),
    ],
    ids=["facts", "per order", "dropped lines", "changes", "links"],
)
def test_skewed_join_key_is_split_across_tasks(skewed, run_plan, build):
    assert "skew=true" in run_plan(build(skewed))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, run_plan):
    plan = run_plan(sales_by_region(spark, get_data_folder("sf0.001")))
    assert "ReadSchema: struct<o_orderkey:bigint,o_custkey:bigint>" in plan
    assert "IsNotNull(l_linenumber)" in plan
    assert "l_comment" not in plan and "l_shipdate" not in plan


def test_calendar_join_avoids_shuffle(spark, run_plan):
    star = DerivedStar(Sources.at(spark, get_data_folder("sf0.001")))
    plans = []
    with watching_writes(plans.append):
        plans.append(run_plan(star.daily_sales_snapshot))
    assert set(re.findall(r"SortMergeJoin\S* \[(\w+)", "".join(plans))) == {
        "l_orderkey"
    }


@pytest.mark.parametrize(
    "job",
    [
        checks.check_not_null,
        checks.check_primary_keys,
        checks.check_foreign_keys,
        layer_reconciliation,
        jobs.daily_sales_snapshot,
        jobs.monthly_sales_snapshot,
        jobs.yearly_sales_snapshot,
        return_rates,
        sales_by_calendar_day,
        sales_year_over_year,
    ],
)
def test_lines_and_orders_are_joined_once(spark, example, job):
    plans = []
    with watching_writes(plans.append):
        plans.append(get_physical_plan(job(spark, example)))
    assert (
        len(re.findall(r"Join \[l_orderkey#\w+\], \[o_orderkey", "".join(plans))) == 1
    )


@pytest.mark.parametrize(
    "job", [jobs.daily_sales_snapshot, jobs.monthly_sales_snapshot]
)
def test_snapshot_is_written_without_intermediate_table(spark, example, job):
    plans = []
    with watching_writes(plans.append):
        job(spark, example)
    assert len(plans) == 1


def test_broadcast_is_not_forced_for_unbounded_dimensions(spark, run_plan):
    assert "Broadcast" not in run_plan(
        sales_by_region(spark, get_data_folder("sf0.001"))
    )


def test_top_n_limit_is_applied_before_shuffle(spark, run_plan):
    plan = run_plan(top_customers_per_nation(spark, get_data_folder("sf0.001")))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "any")
