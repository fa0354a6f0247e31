"""Tests for report boundary cases that random data rarely covers."""

from __future__ import annotations

from starmart.reports.baskets import frequent_part_sets
from starmart.reports.fulfillment import open_backlog_daily
from starmart.reports.parts import parts_abc_classes
from starmart.reports.periods import late_rows_restatement
from tests.samples import make_example_tables, header, line, write_sources
from tests.support import assert_rows


def write_sources_with_lines(folder, *lines: dict) -> str:
    headers = [header(order) for order in {row["l_orderkey"] for row in lines}]
    sales_tables = {"src_lineitem": lines, "src_orders": headers}
    return write_sources(folder, **make_example_tables() | sales_tables)


def test_backlog_is_zero_for_region_with_no_open_lines(spark, tmp_path):
    backlog_df = open_backlog_daily(
        spark, write_sources_with_lines(tmp_path, line(1, 1, l_shipdate="1995-01-01"))
    )
    assert_rows(
        backlog_df.groupBy(backlog_df.columns[1:]).count(), [("AFRICA", 0, 0, 0, 2557)]
    )


def test_abc_class_ends_exactly_at_cumulative_share_threshold(spark, tmp_path):
    prices = {1: 80, 2: 15, 3: "2.50", 4: "2.50", 5: 0, 6: -3}
    source = write_sources_with_lines(
        tmp_path, *(line(1, part, part, price) for part, price in prices.items())
    )
    classes_df = parts_abc_classes(spark, source).select(
        "part_key", "position", "abc_class"
    )
    assert_rows(classes_df, [(1, 1, "A"), (2, 2, "B"), (3, 3, "C"), (4, 4, "C")])


def test_fact_arriving_exactly_at_period_close_is_late(spark, tmp_path):
    arrival_times = ["1996-03-02T23:59:59.999999", "1996-03-03T00:00"]
    source = write_sources_with_lines(
        tmp_path, *(line(1, 1, loaded_at=timestamp) for timestamp in arrival_times)
    )
    restated_df = late_rows_restatement(spark, source, closing_day=3).drop(
        "last_arrival"
    )
    assert_rows(restated_df, [(199602, 2, 1, 10, 20)])


def test_itemset_at_exactly_min_support_is_frequent(spark, tmp_path):
    first_part_lines = [line(order, 1, part=1) for order in range(100)]
    source = write_sources_with_lines(
        tmp_path, *first_part_lines, *(line(order, 2, part=2) for order in range(7))
    )
    itemsets_df = frequent_part_sets(spark, source, min_share=0.07, max_size=2)
    assert_rows(itemsets_df, [(1, 2, 2, 7, 0.07)])
