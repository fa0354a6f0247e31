"""Tests that jobs limit shuffle volume and task size without changing their results."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart import session
from starmart.maintenance import adjustments, erasure, refresh, restatement
from starmart.operators import frames
from starmart.operators.calendars import Calendar
from starmart.operators.snapshots import sum_by_grain
from starmart.plans import jobs
from starmart.reports.sales import sales_by_attributes
from starmart.sources.extracts import SCHEMAS, Sources
from starmart.sources.specs import Layout, TableSpec
from starmart.sources.warehouse import Warehouse
from starmart.streaming.facts import stream_monthly_snapshot
from tests.samples import change, header, line, write_sources, write_table
from tests.support import (
    assert_matches_definition,
    assert_rows,
    counting_work,
    collect_rows,
)

ONE_YEAR_CALENDAR = Calendar.of_years(1996, 1996)
ORDERS, LINES = 2_000, 20_000
HOT_KEY_LINE_COUNT = 8_000
LINES_PER_FILE = 60_000
# One group's aggregation buffer exceeds this size; a line buffered for a shuffle takes about half.
GROUP_BYTES = 200


@pytest.fixture(scope="module")
def many_lines(tmp_path_factory) -> str:
    """Synthetic sources with a distinct grouping key per line item and very few CDC changes."""
    return write_sources(
        tmp_path_factory.mktemp("many_lines"),
        src_orders=[header(order, order) for order in range(ORDERS)],
        src_lineitem=[
            line(
                n % ORDERS,
                n // ORDERS,
                part=n,
                l_receiptdate=f"1996-0{n % 3 + 1}-1{n % 7}",
            )
            for n in range(LINES)
        ],
        cdc_lineitem=[change(1, "U", "1997-01-01", line(1, 1, price=99))],
        cdc_orders=[change(2, "D", "1997-01-01", header(2))],
        cdc_customer=[change(3, "D", "1997-01-01", {"c_custkey": 3})],
    )


def test_refresh_shuffles_each_line_four_times_per_build(
    spark, many_lines, like_a_cluster
):
    with counting_work(spark) as metrics:
        diff_counts = collect_rows(
            refresh.warehouse_refresh(spark, many_lines, calendar=ONE_YEAR_CALENDAR)
        )
    assert ("sales_facts", LINES, LINES - 10, 1, 11) in diff_counts
    assert metrics.shuffled < 9 * LINES


@pytest.mark.parametrize("words", [1, 1024])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, words):
    df = spark.range(2_000).selectExpr("nullif(id % 1000, 7) AS key")
    keys_df = spark.range(50).selectExpr("CAST(nullif(id, 7) AS INT) AS key")
    candidates_df, unmatched_df = frames.split_by_bloom_filter(df, keys_df, words)
    assert_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.join(keys_df, "key").isEmpty() and not unmatched_df.isEmpty()


def test_clustered_aggregation_preserves_decimal_precision(spark):
    large_amount = Decimal(10**24)
    cent = Decimal("0.01")
    df = spark.createDataFrame(
        [(1, large_amount, None), (1, cent, cent), (None, None, -large_amount)],
        "key int, a decimal(38,2), b decimal(28,2)",
    )
    totals_df = sum_by_grain(df, ["key"], ["a", "b"], clustered=True)
    assert_rows(totals_df, [(1, large_amount + cent, cent), (None, 0, -large_amount)])


@pytest.mark.parametrize(("buckets", "sections"), [(4, 4), (3, 1)])
def test_versions_are_compared_by_partition_when_layouts_match(
    spark, target, buckets, sections
):
    table = Warehouse(spark, target).table(TableSpec("numbers", {"key": "bigint"}))
    initial_df = spark.range(60).selectExpr("nullif(id % 50, 9) AS key")
    table.overwrite(initial_df, Layout.hashed("key", 4))
    base_commit = table.last_commit()
    updated_df = spark.range(5, 70).selectExpr("nullif(id, 9) AS key")
    table.overwrite(updated_df, Layout.hashed("key", buckets))
    old_dfs, new_dfs, _ = zip(
        *table.sections_since(base_commit, most_bytes=1), strict=True
    )
    assert len(old_dfs) == sections
    assert (
        sum(
            old.exceptAll(new).count()
            for old, new in zip(old_dfs, new_dfs, strict=True)
        )
        == 15
    )
    assert_rows(frames.union_all(new_dfs), updated_df)
    for task_bytes in (0, refresh.TASK_BYTES):
        assert_rows(
            refresh.count_differences_since(table, base_commit, task_bytes),
            [(60, 65, 20, 15)],
        )


def test_incremental_refresh_does_not_shuffle_unchanged_rows(
    spark, many_lines, target, like_a_cluster
):
    jobs.warehouse_build(spark, many_lines, target, ONE_YEAR_CALENDAR)
    with counting_work(spark) as metrics:
        summary_df = restatement.warehouse_incremental_refresh(
            spark, many_lines, target
        )
    assert ("sales_facts", LINES - 10) in collect_rows(
        summary_df.select("table_name", "row_count")
    )
    assert metrics.shuffled < LINES / 10


def test_restated_rows_are_flagged_without_shuffling_snapshot(
    spark, many_lines, target, like_a_cluster
):
    snapshot_df = restatement.daily_snapshot_incremental(
        spark, many_lines, target, ONE_YEAR_CALENDAR
    )
    with counting_work(spark) as metrics:
        rows = collect_rows(snapshot_df.select("gross_sales", "is_restated"))
    assert [sales for sales, is_restated in rows if is_restated] == [99]
    assert metrics.shuffled < LINES / 10


def test_late_arriving_line_does_not_shuffle_stored_snapshots(
    spark, many_lines, tmp_path, target, like_a_cluster
):
    stream_monthly_snapshot(
        spark, many_lines, target, slices=1, calendar=ONE_YEAR_CALENDAR
    )
    write_table(
        tmp_path / "src_lineitem/late.parquet", "src_lineitem", [line(1, 99, part=1)]
    )
    with counting_work(spark) as metrics:
        monthly_df = stream_monthly_snapshot(
            spark, many_lines, target, str(tmp_path), 1, ONE_YEAR_CALENDAR
        )
    assert_rows(monthly_df.filter("part_key = 1").select("gross_sales"), [(20,)])
    assert metrics.shuffled < ORDERS + LINES / 10


@pytest.mark.parametrize(
    "job",
    [
        jobs.daily_sales_snapshot,
        sales_by_attributes,
        adjustments.sales_as_reported,
        jobs.monthly_sales_snapshot,
        restatement.monthly_snapshot_backfill,
        jobs.yearly_sales_snapshot,
    ],
)
def test_rows_per_task_stay_bounded_with_low_shuffle_partition_setting(
    spark, many_lines, monkeypatch, job
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10_000, raising=False)
    scaled_session = spark.newSession()
    scaled_session.conf.set("spark.sql.shuffle.partitions", "2")
    scaled_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scaled_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    scaled_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    with counting_work(scaled_session) as metrics:
        collect_rows(job(scaled_session, many_lines))
    assert 0 < metrics.task_rows < LINES / 4


@pytest.fixture(scope="module")
def hot_order(tmp_path_factory) -> str:
    """Skewed synthetic sources where one order, and so one customer, has nearly all line items."""
    source_dir = tmp_path_factory.mktemp("hot_order")
    order_keys = [0] * HOT_KEY_LINE_COUNT + [*range(1, 100)]
    lines = [
        line(order, n, part=n, price=n**3, l_receiptdate="1997-02-03")
        for n, order in enumerate(order_keys)
    ]
    for i in range(8):
        write_table(
            source_dir / f"src_lineitem.parquet/{i}.parquet",
            "src_lineitem",
            lines[i::8],
        )
    other_tables = {
        "src_orders": [header(order, order) for order in range(100)],
        "cdc_lineitem": [change(1, "D", "1997-03-01", line(0, 1))],
    }
    for name in SCHEMAS.keys() - {"src_lineitem"}:
        write_table(source_dir / f"{name}.parquet", name, other_tables.get(name, []))
    return str(source_dir)


@pytest.fixture
def in_miniature(spark) -> SparkSession:
    """A session with the jobs' AQE partition sizes and skew threshold scaled to 1/1024."""
    scaled_session = spark.newSession()
    session.apply_defaults(scaled_session)
    as_kilobytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsKb
    for conf_key in (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    ):
        scaled_session.conf.set(
            conf_key, as_kilobytes(scaled_session.conf.get(conf_key))
        )
    scaled_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scaled_session.conf.set("spark.sql.files.minPartitionNum", "8")
    return scaled_session


@pytest.mark.parametrize(
    "job",
    [
        sales_by_attributes,
        adjustments.sales_as_reported,
        jobs.monthly_sales_snapshot,
        restatement.monthly_snapshot_backfill,
        jobs.yearly_sales_snapshot,
    ],
)
def test_skewed_order_and_customer_keys_are_split_across_tasks(
    in_miniature, hot_order, job
):
    with counting_work(in_miniature) as metrics:
        assert_matches_definition(job(in_miniature, hot_order), job.__name__, hot_order)
    assert 0 < metrics.fullest_task < HOT_KEY_LINE_COUNT * 0.6


@pytest.fixture(scope="module")
def one_large_file(tmp_path_factory) -> str:
    """Synthetic sources with few orders and one file of line items with distinct grouping keys."""
    source_dir = tmp_path_factory.mktemp("one_large_file")
    tables = {
        "src_orders": [header(order, order) for order in range(100)],
        "src_lineitem": [
            line(n % 100, n, part=n, l_receiptdate="1997-02-03")
            for n in range(LINES_PER_FILE)
        ],
        "cdc_lineitem": [change(1, "D", "1997-03-01", line(1, 1))],
    }
    for name in SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


@pytest.fixture
def small_tasks(spark) -> SparkSession:
    """A session with a few thousand rows per shuffle task that broadcasts small order tables."""
    scaled_session = spark.newSession()
    scaled_session.conf.set("spark.sql.shuffle.partitions", "32")
    scaled_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    scaled_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    return scaled_session


@pytest.mark.parametrize(
    "job",
    [
        jobs.daily_sales_snapshot,
        jobs.monthly_sales_snapshot,
        restatement.monthly_snapshot_backfill,
        jobs.yearly_sales_snapshot,
    ],
)
def test_task_memory_is_bounded_when_aggregating_large_file(
    small_tasks, one_large_file, job
):
    with counting_work(small_tasks) as metrics:
        snapshot_df = job(small_tasks, one_large_file)
    assert_matches_definition(snapshot_df, job.__name__, one_large_file)
    assert 0 < metrics.task_memory < GROUP_BYTES * LINES_PER_FILE


@pytest.fixture(scope="module")
def one_large_month(spark, one_large_file, tmp_path_factory) -> str:
    """A built warehouse where each snapshot stores all sales in a single file."""
    target_dir = str(tmp_path_factory.mktemp("one_large_month"))
    build_session = spark.newSession()
    build_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    jobs.warehouse_build(build_session, one_large_file, target_dir)
    return target_dir


@pytest.mark.parametrize(
    "job", [jobs.monthly_sales_snapshot, jobs.yearly_sales_snapshot]
)
def test_stored_file_rollup_bounds_task_memory(
    small_tasks, one_large_file, one_large_month, job
):
    with counting_work(small_tasks) as metrics:
        snapshot_df = job(small_tasks, one_large_month)
    assert_matches_definition(snapshot_df, job.__name__, one_large_file)
    assert 0 < metrics.task_memory < GROUP_BYTES * LINES_PER_FILE


def write_synthetic_line_files(source_dir: Path, num_files: int) -> str:
    """Write synthetic sources with `LINES` line items per file, all with distinct grouping keys."""
    for i in range(num_files):
        line_numbers = range(i * LINES, (i + 1) * LINES)
        lines = [
            line(n % 100, n, part=n, l_receiptdate="1997-02-03") for n in line_numbers
        ]
        write_table(
            source_dir / f"src_lineitem.parquet/{i}.parquet", "src_lineitem", lines
        )
    other_tables = {
        "src_orders": [header(order, order) for order in range(100)],
        "cdc_lineitem": [change(1, "D", "1997-03-01", line(1, 1))],
    }
    for name in SCHEMAS.keys() - {"src_lineitem"}:
        write_table(source_dir / f"{name}.parquet", name, other_tables.get(name, []))
    return str(source_dir)


@pytest.fixture
def full_reads(small_tasks, empty) -> SparkSession:
    """A session with input splits at 1/128 of the jobs' size, fully packed as for a large input."""
    Sources.at(small_tasks, empty)
    as_bytes = (
        small_tasks._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    for conf_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        small_tasks.conf.set(conf_key, as_bytes(small_tasks.conf.get(conf_key)) // 128)
    small_tasks.conf.set("spark.sql.files.minPartitionNum", "1")
    return small_tasks


def test_backfill_task_memory_does_not_scale_with_input_size(full_reads, tmp_path):
    def measure_task_memory(num_files: int) -> float:
        source_dir = write_synthetic_line_files(tmp_path / str(num_files), num_files)
        with counting_work(full_reads) as metrics:
            snapshot_df = restatement.monthly_snapshot_backfill(full_reads, source_dir)
        assert_matches_definition(snapshot_df, "monthly_snapshot_backfill", source_dir)
        return metrics.task_memory

    assert 0 < measure_task_memory(5) < 1.5 * measure_task_memory(1)


def test_default_input_split_size_applies_unless_user_configured(spark, empty):
    conf_key = "spark.sql.files.maxPartitionBytes"
    new_session = spark.newSession()
    Sources.at(new_session, empty)
    assert new_session.conf.get(conf_key) == "32m"
    new_session.conf.set(conf_key, "99m")
    Sources.at(new_session, empty)
    assert new_session.conf.get(conf_key) == "99m"


def test_default_advisory_partition_size_applies_unless_user_configured(spark):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    new_session = spark.newSession()
    session.apply_defaults(new_session)
    assert new_session.conf.get(conf_key) == "16m"
    new_session.conf.set(conf_key, "99m")
    session.apply_defaults(new_session)
    assert new_session.conf.get(conf_key) == "99m"


def test_build_and_erasure_shuffle_each_line_at_most_seven_times(spark, many_lines):
    with counting_work(spark) as metrics:
        summary_df = erasure.customer_erasure(
            spark, many_lines, calendar=ONE_YEAR_CALENDAR
        )
    assert ("sales_facts", 10) in collect_rows(
        summary_df.select("table_name", "unknown_rows")
    )
    # The small orders table is broadcast here, which avoids one of the seven shuffles.
    assert metrics.shuffled < 6.5 * LINES


def test_erasure_does_not_shuffle_other_customers_rows(
    spark, many_lines, target, like_a_cluster
):
    jobs.warehouse_build(spark, many_lines, target, ONE_YEAR_CALENDAR)
    with counting_work(spark) as metrics, pytest.warns(
        erasure.ErasureIncompleteWarning
    ):
        summary_rows = collect_rows(erasure.customer_erasure(spark, many_lines, target))
    assert ("sales_facts", LINES, 10, LINES, 10, 100, 10 * LINES) in summary_rows
    assert metrics.shuffled < LINES / 10
