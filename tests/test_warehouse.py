"""Tests for the warehouse build, using a small dataset with hand-calculated expected results."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from starmart.functions.catalog import register_sql_functions
from starmart.operators.calendars import Calendar
from starmart.plans import jobs
from starmart.plans.dimensions import build_date_members, build_month_members
from starmart.plans.facts import build_conformed_fact_rows
from starmart.plans.model import (
    CUSTOMERS_DIM,
    DAILY_SNAPSHOT,
    DATE_DIM,
    DIMENSIONS,
    FACT_TABLES,
    MONTH_DIM,
    MONTHLY_SNAPSHOT,
    PARTS_DIM,
    SALES_FACTS,
    TABLES,
)
from starmart.plans.stages import build_warehouse, set_up_catalog
from starmart.quality.checks import check_foreign_keys
from starmart.sources.extracts import Sources
from starmart.sources.specs import MissingColumnsError
from starmart.sources.tables import MissingTableError
from starmart.sources.warehouse import TargetBusyError, Warehouse
from tests.support import (
    Outage,
    assert_rows,
    failing_commit,
    parse_decimals,
    collect_rows,
)


@pytest.fixture(scope="module")
def warehouse(spark, example, tmp_path_factory) -> Warehouse:
    example_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("sales mart")))
    build_warehouse(example_warehouse, Sources.at(spark, example), namespace="example")
    return example_warehouse


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.name)
def test_files_and_views_match_declared_schema(spark, warehouse, spec):
    stored_df = warehouse.read(spec)
    view_df = spark.table(f"example.{spec.name}")
    assert (
        spark.read.parquet(stored_df.inputFiles()[0].replace("%20", " ")).dtypes
        == view_df.dtypes
    )
    assert view_df.dtypes == list(spec.columns.items())
    assert view_df.count() == stored_df.count()


def test_customers_without_region_are_excluded(warehouse):
    unknown_labels = (
        "unknown name",
        "unknown address",
        "unknown nation",
        "unknown region",
    )
    assert_rows(
        warehouse.read(CUSTOMERS_DIM),
        [
            (-1, *unknown_labels, "unknown phone number"),
            (1, "Ash Ltd", "1 First St", "KENYA", "AFRICA", "10-100"),
            (2, "Birch SA", None, "FRANCE", "EUROPE", "20-200"),
        ],
    )


def test_null_part_attributes_remain_null(warehouse):
    part_df = warehouse.read(PARTS_DIM).filter("key = 20")
    assert_rows(
        part_df, [(20, "nut", None, "B2", "BRASS", None, "BAG", Decimal("1.50"))]
    )


def test_date_and_month_dimensions(warehouse):
    dates_df = warehouse.read(DATE_DIM)
    months_df = warehouse.read(MONTH_DIM)
    assert (dates_df.count(), months_df.count()) == (2558, 85)
    assert_rows(
        dates_df.filter("key IN (-1, 19930101, 19950101, 19961230)").drop("date"),
        [
            (-1, "unknown day of week", *[None] * 4, "unknown month", *[None] * 4),
            (19930101, "Friday", 6, 1, 1, 53, "January", 1, 1, 1993, False),
            (19950101, "Sunday", 1, 1, 1, 52, "January", 1, 1, 1995, True),
            (19961230, "Monday", 2, 30, 365, 1, "December", 12, 4, 1996, False),
        ],
    )
    leap_month_df = months_df.filter("key = 199602")
    assert_rows(leap_month_df, [(199602, date(1996, 2, 1), "February", 2, 1, 1996, 29)])


def test_calendar_can_start_and_end_mid_month(spark):
    calendar = Calendar(date(2023, 12, 31), date(2024, 2, 1))
    assert build_date_members(spark, calendar).count() == 33 + 1
    month_lengths_df = build_month_members(spark, calendar).select("key", "num_days")
    assert_rows(
        month_lengths_df, [(-1, None), (202312, 31), (202401, 31), (202402, 29)]
    )
    with pytest.raises(ValueError):
        Calendar(calendar.end, calendar.start)


def test_facts_round_each_line_and_keep_unmatched_keys(warehouse):
    facts_df = warehouse.read(SALES_FACTS)
    assert_rows(
        facts_df.select(
            "order_num", "customer_key", "part_key", "net_sales", "is_returned"
        ),
        [
            (100, 1, 10, Decimal("94.50"), 0),
            (100, 1, 10, 0, 1),
            (100, 1, 10, Decimal("0.13"), 0),
            (100, 1, 10, Decimal("0.13"), 0),
            (100, 1, 77, Decimal("10.80"), 0),
            (200, -1, -1, None, 0),
            (300, 3, 20, 40, 0),
        ],
    )
    first_lines_df = facts_df.filter("line_item_num = 1 AND order_num < 300")
    assert_rows(
        first_lines_df.select(facts_df.columns[-6:]),
        [(1, 0, 19960201, 19960225, 19960229, 19960220), (0, 0, -1, -1, -1, -1)],
    )


def test_snapshots_fill_date_gaps_and_drop_dates_outside_calendar(warehouse):
    daily_df = warehouse.read(DAILY_SNAPSHOT)
    monthly_df = warehouse.read(MONTHLY_SNAPSHOT)
    assert (daily_df.count(), monthly_df.count()) == (2558, 87)
    assert_rows(
        daily_df.filter("num_parts <> 0"),
        [
            (-1, -1, *parse_decimals("3 0 30 0 0"), -1),
            (1, 10, *parse_decimals("2 0 0.50 0 0.26"), 19960228),
            (1, 10, *parse_decimals("3 1 150 50 94.50"), 19960229),
            (1, 77, *parse_decimals("1 0 10 0 10.80"), 19960301),
        ],
    )
    assert_rows(
        monthly_df.filter("num_parts <> 0"),
        [
            (-1, -1, *parse_decimals("3 0 30 0 0"), -1),
            (1, 10, *parse_decimals("5 1 150.50 50 94.76"), 199602),
            (1, 77, *parse_decimals("1 0 10 0 10.80"), 199603),
        ],
    )


@pytest.mark.parametrize(
    "spec", [DAILY_SNAPSHOT, MONTHLY_SNAPSHOT], ids=lambda spec: spec.name
)
def test_snapshot_files_are_sorted_by_primary_key(warehouse, spec):
    for file_uri in warehouse.read(spec).inputFiles():
        rows = pq.ParquetFile(unquote(urlparse(file_uri).path)).read().to_pylist()
        keys = [[row[name] for name in spec.primary_key] for row in rows]
        assert keys == sorted(keys)


def test_foreign_key_violations(spark, warehouse):
    assert_rows(
        check_foreign_keys(spark, warehouse.location),
        [
            ("sales_facts", "customer_key", 3, 1),
            ("sales_facts", "part_key", 77, 1),
            ("sales_facts", "receipt_date_key", 19990105, 1),
            ("daily_sales_snapshot", "part_key", 77, 1),
            ("monthly_sales_snapshot", "part_key", 77, 1),
        ],
    )


def test_primary_and_foreign_keys_are_stored_in_metadata(spark, warehouse):
    properties = dict(collect_rows(spark.sql("SHOW TBLPROPERTIES example.sales_facts")))
    assert json.loads(properties["primary_key"]) == ["order_num", "line_item_num"]
    foreign_keys_per_table = [
        warehouse.table(spec).last_commit().foreign_keys for spec in TABLES
    ]
    assert sum(map(len, foreign_keys_per_table)) == 12


def test_setup_registers_existing_warehouse_in_new_catalog(spark, warehouse):
    spark.sql("DROP SCHEMA example CASCADE")
    assert set_up_catalog(Warehouse(spark, warehouse.location)) == "example"
    assert spark.table("example.sales_facts").count() == 7
    with pytest.raises(ValueError):
        set_up_catalog(warehouse, "renamed")


@pytest.mark.parametrize("prefix", ["example.", ""])
def test_sql_functions(spark, warehouse, prefix):
    register_sql_functions(spark)
    expected_by_call = {
        "date_key(DATE'1996-02-29')": 19960229,
        "date_key(NULL)": None,
        "net_sales(-0.25, 0.5, 0, 0)": Decimal("-0.13"),
        "net_sales(100, 0.125, 0, 0)": 87,
        "net_sales(100, 0.1, 0.1, 1)": 0,
        "net_sales(100, NULL, 0.1, 1)": None,
    }
    results = spark.sql(
        f"SELECT {', '.join(prefix + call for call in expected_by_call)}"
    ).first()
    assert list(results) == list(expected_by_call.values())


def test_rebuild_is_idempotent(spark, example, warehouse):
    original_dfs = [warehouse.read(spec) for spec in TABLES]
    jobs.warehouse_build(spark, example, warehouse.location)
    for spec, original_df in zip(TABLES, original_dfs, strict=True):
        assert_rows(warehouse.read(spec), original_df)
    assert len(warehouse.unused_folders()) == len(TABLES)


def test_resumed_build_skips_completed_stages(spark, example, warehouse, target):
    with failing_commit(SALES_FACTS), pytest.raises(Outage):
        jobs.warehouse_build(spark, example, target)
    target_warehouse = Warehouse(spark, target)
    assert not any(target_warehouse.table(spec).exists() for spec in FACT_TABLES)

    jobs.warehouse_build(spark, example, target, resume=True)
    for spec in TABLES:
        assert target_warehouse.table(spec).last_commit().run == (
            1 if spec in DIMENSIONS else 2
        )
        assert_rows(target_warehouse.read(spec), warehouse.read(spec))


def test_missing_column_fails_before_any_write(spark, example, target):
    sources = Sources.at(spark, example)
    invalid_sources = sources.replacing(
        src_lineitem=sources["src_lineitem"].drop("l_tax")
    )
    with pytest.raises(MissingColumnsError, match="l_tax"):
        build_warehouse(Warehouse(spark, target), invalid_sources)
    assert not Warehouse(spark, target).table(DATE_DIM).exists()


def test_fact_stage_requires_date_dimension(spark, example, target):
    with pytest.raises(MissingTableError, match="date_dim"):
        jobs.run_facts_build(spark, example, target)


def test_concurrent_run_on_same_target_is_rejected(spark, example, target):
    with Warehouse(spark, target).run(), pytest.raises(TargetBusyError):
        jobs.parts_dim(spark, example, target)
    assert jobs.parts_dim(spark, example, target).count() == 3


@pytest.mark.parametrize(
    ("period", "partitions"), [(None, [199603]), ("day", [199603, 19960301])]
)
def test_fact_rebuild_preserves_target_partitioning(
    spark, example, target, period, partitions
):
    calendar = Calendar(date(1996, 2, 1), date(1996, 3, 31))
    jobs.warehouse_build(spark, example, target, calendar, partition_by=period)
    jobs.run_facts_build(spark, example, target)
    for spec in FACT_TABLES:
        march_df = Warehouse(spark, target).table(spec).read(partitions)
        assert_rows(march_df.selectExpr("sum(net_sales)"), [(Decimal("10.80"),)])


def test_floats_and_timestamps_are_conformed_to_fact_schema(spark):
    prices = [0.125, -0.125, 1.005, 2.675, float("nan"), float("inf"), 1e16, 9e15]
    prices_df = spark.createDataFrame(
        list(enumerate(prices)), "l_linenumber int, price double"
    )
    raw_lines_df = prices_df.selectExpr(
        "*",
        "price AS l_extendedprice",
        *(
            f"1D AS {name}"
            for name in ("l_orderkey", "l_partkey", "l_quantity", "l_tax")
        ),
        "-0D AS l_discount",
        *(f"'N' AS {name}" for name in ("l_returnflag", "l_linestatus")),
        f"TIMESTAMP_NTZ'{datetime(1996, 2, 29, 23, 59)}' AS l_shipdate",
    )
    orders_df = spark.sql("SELECT 1 AS o_orderkey, 7 AS o_custkey, NULL AS o_orderdate")
    facts_df = build_conformed_fact_rows(raw_lines_df, orders_df).orderBy(
        "line_item_num"
    )
    assert facts_df.dtypes == list(SALES_FACTS.columns.items())
    rows = facts_df.collect()
    assert [row.gross_sales for row in rows] == [
        *parse_decimals("0.13 -0.13 1.01 2.68"),
        *[None] * 3,
        9e15,
    ]
    assert [row.net_sales for row in rows] == [
        *parse_decimals("0.26 -0.26 2.02 5.36"),
        *[None] * 4,
    ]
    assert {row[-4:] for row in rows} == {(-1, -1, -1, 19960229)}


def test_calendar_extension_creates_partitions_for_new_years_with_sales(
    spark, example, target
):
    jobs.run_calendar_extension(spark, example, target, Calendar.of_years(1996, 1996))
    daily_table = Warehouse(spark, target).table(DAILY_SNAPSHOT)
    assert_rows(
        daily_table.read([199901]).selectExpr("count(*)", "sum(gross_sales)"),
        [(31, 40)],
    )
    assert_rows(
        daily_table.read([0]).filter("receipt_date_key > 0 AND gross_sales <> 0"), []
    )
