"""Test allocation, special dates, the adjustment ledger, version keys and customer erasure.

Expected values are computed by hand.
"""

from __future__ import annotations

from datetime import datetime, time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.maintenance.adjustments import (
    facts_as_of,
    sales_adjustment_ledger,
    sales_as_reported,
)
from starmart.maintenance.erasure import (
    CUSTOMER_TABLES,
    ErasureIncompleteWarning,
    customer_erasure,
)
from starmart.maintenance.versioned_star import (
    VERSION_KEY_COLUMN,
    versioned_star_load,
)
from starmart.operators.allocation import allocate
from starmart.operators.calendars import Calendar
from starmart.plans.facts import daily_rows, monthly_rows
from starmart.plans.model import DAILY_SNAPSHOT, DATE_DIM, MONTHLY_SNAPSHOT, SALES_FACTS
from starmart.plans.special_members import (
    RESOLVED_FACTS,
    SPECIAL_DATE_DIM,
    calendar_special_members,
)
from starmart.sources.warehouse import Warehouse
from tests.samples import change, header, line, write_sources
from tests.support import Outage, assert_rows, failing_commit, parse_decimals

ONE_YEAR_CALENDAR = Calendar.of_years(1996, 1996)


def test_allocation_is_exact_to_the_cent(spark, like_a_cluster):
    max_amount = "9999999999999999.99"
    cases = [
        ("1.00", "1 1 1", "0.34 0.33 0.33"),
        ("-0.10", "1 2 -5", "-0.03 -0.07 0"),
        ("0.05", "0 -1", "0.03 0.02"),
        (
            max_amount,
            f"{max_amount} {max_amount} 0.01",
            "4999999999999999.99 4999999999999999.99 0.01",
        ),
        ("0.07", "1 " * 100, "0.01 " * 7 + "0 " * 93),
    ]
    expected = [
        (bill_id, item_id, *parse_decimals(amount), *weight_and_share)
        for bill_id, (amount, weights, shares) in enumerate(cases)
        for item_id, weight_and_share in enumerate(
            zip(parse_decimals(weights), parse_decimals(shares), strict=True)
        )
    ] + [
        (8, 0, None, *parse_decimals("1"), None),
        (9, 0, *parse_decimals("2"), None, *parse_decimals("2")),
    ]
    input_df = spark.createDataFrame(
        [row[:4] for row in expected],
        "bill int, item int, due decimal(18,2), size decimal(18,2)",
    )
    assert_rows(allocate(input_df, "bill", "item", "due", "size", "share"), expected)


def test_missing_dates_resolve_to_special_members(spark, tmp_path, target):
    null_dates = {"l_shipdate": None, "l_receiptdate": None}
    source = write_sources(
        tmp_path / "source",
        src_orders=[header(1)],
        src_lineitem=[
            line(1, 1, l_linestatus="O", **null_dates),
            line(1, 2, **null_dates),
            line(1, 3, l_returnflag="n", **null_dates),
            line(1, 4, l_receiptdate="2099-12-31"),
        ],
    )
    calendar_special_members(spark, source, target)
    warehouse = Warehouse(spark, target)
    assert_rows(
        warehouse.read(RESOLVED_FACTS).select(
            "line_item_num", "ship_date_key", "receipt_date_key"
        ),
        [(1, -2, -2), (2, -1, -3), (3, -1, -1), (4, 19960220, -4)],
    )
    assert warehouse.read(SPECIAL_DATE_DIM).filter("member_kind <> 'Day'").count() == 4
    assert warehouse.names() == [SPECIAL_DATE_DIM.name, RESOLVED_FACTS.name]


def test_ledger_reconstructs_point_in_time_facts(spark, tmp_path, target):
    source = write_sources(
        tmp_path / "source",
        src_orders=[header(1, 7)],
        src_lineitem=[line(1, 1), line(1, 1)],
        cdc_lineitem=[
            change(1, "U", "1997-01-01", line(1, 1, price=99)),
            change(2, "U", "1997-06-01", line(1, 1, price=99, l_returnflag="A")),
        ],
        cdc_orders=[change(1, "U", "1998-01-01", header(1, 8))],
    )
    ledger_df = sales_adjustment_ledger(spark, source, target)
    columns = ["customer_key", "gross_sales", "copies"]
    assert_rows(
        ledger_df.selectExpr("year(changed_at)", *columns),
        [(1997, 7, 10, -2), (1997, 7, 99, 1), (1998, 7, 99, -1), (1998, 8, 99, 1)],
    )
    as_of_df = facts_as_of(
        Warehouse(spark, target).read(SALES_FACTS), ledger_df, datetime(1997, 1, 1)
    )
    assert_rows(as_of_df.select(*columns), [(7, 99, 1)])


def test_late_arriving_change_repoints_only_subsequent_orders(spark, tmp_path, target):
    source = write_sources(
        tmp_path / "source",
        src_customer=[{"c_custkey": 1, "c_name": "Oak"}],
        src_orders=[
            header(1, day="1995-01-01"),
            header(2, day="1995-01-02"),
            header(3, day=None),
        ],
        src_lineitem=[line(order_key, 1) for order_key in (1, 2, 3)],
        cdc_customer=[
            change(
                1,
                "U",
                "1995-01-01T09:00",
                {"c_custkey": 1, "c_name": "Yew"},
                "1998-01-01",
            )
        ],
    )
    facts_df = versioned_star_load(spark, source, target)
    assert_rows(
        facts_df.select("order_num", VERSION_KEY_COLUMN, "version", "is_repointed"),
        [(1, 1, 1, False), (2, 2, 2, True), (3, -1, None, False)],
    )
    assert set(versioned_star_load(spark, source, target).inputFiles()) == set(
        facts_df.inputFiles()
    )


@pytest.mark.filterwarnings(
    "error::starmart.maintenance.erasure.ErasureIncompleteWarning"
)
def test_erasure_removes_customer_from_all_files_and_preserves_totals(
    spark, example, target
):
    report_df = customer_erasure(
        spark, example, target, keys=[1], calendar=ONE_YEAR_CALENDAR
    )
    assert_rows(
        report_df.filter("table_name = 'sales_facts'").drop("table_name"),
        [(7, 5, 7, 6, *parse_decimals("105.56 145.56"))],
    )
    for spec in CUSTOMER_TABLES:
        key_column = "customer_key" if "customer_key" in spec.columns else "key"
        files = list(Path(target, spec.name).rglob("*.parquet"))
        assert files
        assert not any(
            1 in pq.ParquetFile(file).read()[key_column].to_pylist() for file in files
        )
    read = Warehouse(spark, target).read
    assert_rows(read(DAILY_SNAPSHOT), daily_rows(read(SALES_FACTS), read(DATE_DIM)))
    assert_rows(read(MONTHLY_SNAPSHOT), monthly_rows(read(DAILY_SNAPSHOT)))


def test_interrupted_erasure_resumes_and_warns_about_undeleted_files(
    spark, example, target
):
    with failing_commit(DAILY_SNAPSHOT, number=2), pytest.raises(Outage):
        customer_erasure(spark, example, target, keys=[1], calendar=ONE_YEAR_CALENDAR)
    with pytest.warns(ErasureIncompleteWarning, match="customers_dim/data-1-"):
        report_df = customer_erasure(spark, example, target, keys=[1])
    affected_tables_df = report_df.filter("rows_affected > 0").select("table_name")
    assert_rows(affected_tables_df, [(DAILY_SNAPSHOT.name,)])
    read = Warehouse(spark, target).read
    assert_rows(read(DAILY_SNAPSHOT), daily_rows(read(SALES_FACTS), read(DATE_DIM)))


def test_reported_monthly_totals_match_facts_as_of_quarter_end(spark, messy, target):
    ledger_df = sales_adjustment_ledger(spark, messy, target)
    reported_df = sales_as_reported(spark, messy, target)
    quarter_ends = sorted({row.quarter_end for row in reported_df.collect()} - {None})
    cutoff = quarter_ends[len(quarter_ends) // 2]
    reported_rows = (
        reported_df.filter(f"quarter_end IS NULL OR quarter_end <= DATE'{cutoff}'")
        .orderBy("quarter_end")
        .collect()
    )
    latest_totals = {
        row.receipt_month_key: (row.fact_count, row.net_sales) for row in reported_rows
    }

    original_df = Warehouse(spark, target).read(SALES_FACTS)
    expected = dict.fromkeys(latest_totals, (0, 0))
    for fact in facts_as_of(
        original_df, ledger_df, datetime.combine(cutoff, time.max)
    ).collect():
        month = fact.receipt_date_key // 100
        count, net_sales = expected[month]
        expected[month] = count + fact.copies, net_sales + fact.copies * (
            fact.net_sales or 0
        )
    assert latest_totals == expected
