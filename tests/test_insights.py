"""Test golden records and change drivers on synthetic data with known duplicates and changes."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

import pytest

from starmart.quality.duplicates import ACCOUNT_CROSSWALK, customer_golden_records
from starmart.reports.change import explain_change, sales_change_drivers
from starmart.reports.navigation import AggregateRequest, find_coarsest_table
from starmart.sources.extracts import CUSTOMER_SCHEMA
from starmart.sources.warehouse import Warehouse
from tests.samples import make_example_tables, rows_to_dicts, write_sources
from tests.support import assert_rows, query


def test_golden_records(spark, tmp_path, target):
    # The companies and phone numbers are fictitious, and the typos are intentional.
    accounts = rows_to_dicts(
        CUSTOMER_SCHEMA,
        (1, "Harbuor Supply", "12 Rope Walk, Eastby", None, "n/a"),
        (2, "Harbour Supply", "12 Rope Walk, Eastby", 0, "000-000-0000"),
        (3, " HARBOUR  SUPPLY ", "12 Rope Wlk, Eastby", 1, "+99 555 0101"),
        (4, "Harbour Suply", "7 New Quay, Westby", 1, "995550101"),
        (5, "Harbour Supply", "400 Hill Road, Northby", 0, "n/a"),
        (6, "Quayside Tools", "12 Rope Walk, Eastby", 2, "+99 555 0101"),
        (7, "Café Жук Works", "9 Mill Lane", 0, None),
        (8, "CAFÉ жук Work", "9 Mill Lane", 0, None),
        (9, "AB Ltd", "9 Mill Lane", None, None),
        (10, "AC Ltd", "9 Mill Lane", None, None),
        (11, "", " ", None, "n/a"),
        (12, None, " ", None, "n/a"),
        (13, "山川商事", "港町一丁目", None, None),
        (14, "山河商事", "港町一丁", None, None),
    )
    source = write_sources(
        tmp_path, **make_example_tables() | {"src_customer": accounts}
    )
    golden_df = customer_golden_records(spark, source, target)
    master_keys = [1, 1, 1, 1, 5, 6, 7, 7, 9, 10, 11, 12, 13, 13]
    assert_rows(
        Warehouse(spark, target).read(ACCOUNT_CROSSWALK), enumerate(master_keys, 1)
    )
    assert_rows(
        golden_df.filter("key IN (1, 2, 6, 11)"),
        [
            (
                1,
                "Harbour Supply",
                "12 Rope Walk, Eastby",
                "FRANCE",
                "EUROPE",
                "+99 555 0101",
                4,
            ),
            (
                6,
                "Quayside Tools",
                "12 Rope Walk, Eastby",
                "NOWHERE",
                None,
                "+99 555 0101",
                1,
            ),
            (11, None, None, None, None, None, 1),
        ],
    )


def test_explain_change_finds_only_injected_changes(spark):
    def get_growth_factor(region: str | None, brand: str, kind: str) -> Decimal:
        if (region, brand) == (None, "b"):
            return Decimal(3)
        return Decimal("0.8") if kind == "z" else Decimal("1.1")

    combinations = product(["N", "S", None], "abc", "xyz")
    cells_df = spark.createDataFrame(
        [
            (*cell, Decimal(100), 100 * get_growth_factor(*cell))
            for cell in combinations
        ],
        "region string, brand string, kind string, base_net_sales decimal, net_sales decimal",
    )
    drivers_df = explain_change(
        cells_df, ["region", "brand", "kind"], segments=5, max_attributes=3
    )
    assert_rows(
        drivers_df.select("position", "segment", "change"),
        [
            (1, "region is missing and brand = 'b'", 600),
            (2, "kind = 'z'", -160),
            (3, "all other sales", 160),
        ],
    )


def test_segments_sum_to_yearly_totals(spark, messy):
    yearly_totals_sql = """
        SELECT sum(net_sales) FILTER (year(o_orderdate) = 1997),
               sum(net_sales) FILTER (year(o_orderdate) = 1998)
        FROM matched_lines"""
    drivers_df = sales_change_drivers(spark, messy, segments=2)
    totals_df = drivers_df.selectExpr("sum(base_net_sales)", "sum(net_sales)")
    assert drivers_df.count() == 3
    assert_rows(totals_df, query(messy, yearly_totals_sql, "matched_lines"))


@pytest.mark.parametrize(
    ("role", "attribute", "table"),
    [
        ("receipt", "year", "monthly_sales_snapshot"),
        ("receipt", "is_weekend", "daily_sales_snapshot"),
        ("receipt", "date", "daily_sales_snapshot"),
        ("order", "quarter", "sales_facts"),
    ],
)
def test_request_routes_to_coarsest_compatible_table(role, attribute, table):
    assert find_coarsest_table(AggregateRequest("any", role, attribute)).name == table


def test_unsupported_request_raises():
    with pytest.raises(ValueError):
        find_coarsest_table(AggregateRequest("any", "payment", "year"))
