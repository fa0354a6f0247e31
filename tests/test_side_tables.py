"""Tests for the side outputs that jobs write in addition to the rows they return."""

from __future__ import annotations

from pathlib import Path

from starmart.approx.sampling import SAMPLED_FACTS, approx_sales_from_sample
from starmart.quality import quarantine
from starmart.reports.export import sales_wide_export
from starmart.sources.warehouse import Warehouse
from tests.samples import make_example_tables, header, line, write_sources
from tests.support import assert_matches_definition, assert_rows, query


def test_dropped_rows_are_quarantined_with_all_columns(spark, example, target):
    quarantine.dropped_rows_quarantine(spark, example, target)
    read_table = Warehouse(spark, target).read
    lines_sql = """
        SELECT *, IF(l_orderkey = 999, 'no_order', 'null_line_number') FROM src_lineitem
        WHERE l_orderkey = 999 OR l_linenumber IS NULL"""
    customers_sql = """
        SELECT *, IF(c_custkey = 3, 'no_region', 'no_nation') FROM src_customer
        WHERE c_custkey > 2"""
    facts_sql = "SELECT *, 'outside_calendar' FROM sales_facts WHERE order_num = 300"
    assert_rows(read_table(quarantine.DROPPED_LINES), query(example, lines_sql))
    assert_rows(read_table(quarantine.DROPPED_CUSTOMERS), query(example, customers_sql))
    assert_rows(
        read_table(quarantine.DROPPED_FACTS), query(example, facts_sql, "sales_facts")
    )


def test_quality_gate_routes_each_fact_to_clean_or_suspect_table(spark, messy, target):
    quarantine.fact_quality_gate(spark, messy, target)
    read_table = Warehouse(spark, target).read
    clean_df = read_table(quarantine.CLEAN_FACTS)
    suspect_df = read_table(quarantine.SUSPECT_FACTS)
    assert_matches_definition(
        clean_df.union(suspect_df.drop("broken_rules")), "sales_facts", messy
    )


def test_superseded_records_are_stored_with_duplicate_counts(spark, tmp_path, target):
    source = write_sources(
        tmp_path / "source",
        src_orders=[
            header(1, 7),
            header(1, 7),
            header(1, 5, loaded_at="1997-01-01"),
            header(None),
        ],
        src_lineitem=[
            line(1, 1, price=3),
            line(1, 1, price=9),
            line(1, 1, price=9),
            line(1, 2),
        ],
    )
    facts_df = quarantine.sales_facts_deduplicated(spark, source, target)
    read_table = Warehouse(spark, target).read
    lines_df = read_table(quarantine.SUPERSEDED_LINES)
    headers_df = read_table(quarantine.SUPERSEDED_HEADERS)
    assert_rows(facts_df.select("customer_key", "gross_sales"), [(5, 9), (5, 10)])
    assert "sales_facts" not in Warehouse(spark, target).names()
    assert_rows(headers_df.select("o_custkey", "copies"), [(7, 2)])
    assert_rows(lines_df.select("l_extendedprice", "copies"), [(3, 1), (9, 1)])


def test_rejected_record_retains_file_name_and_raw_text(spark, tmp_path, target):
    # This truncated record is synthetic test data.
    record = {"record_id": 1, "file_name": "depot.txt", "raw_text": "17|2|"}
    source = write_sources(tmp_path / "source", landing_lineitem=[record])
    quarantine.line_files_load(spark, source, target)
    rejected_df = Warehouse(spark, target).read(quarantine.REJECTED_RECORDS)
    assert_rows(rejected_df, [(*record.values(), "field_count")])


def test_export_is_partitioned_by_year_and_overwrites_previous_export(
    spark, example, tmp_path, target
):
    export_path = Path(target, "sales_wide")

    def export_and_list_partitions(source: str) -> set[str]:
        exported_df = sales_wide_export(spark, source, target)
        assert_matches_definition(
            spark.read.parquet(str(export_path)), "sales_wide_export", source
        )
        assert_rows(exported_df, query(source, f"FROM '{export_path}/**/*.parquet'"))
        return {folder.name for folder in export_path.iterdir() if folder.is_dir()}

    tables = make_example_tables() | {
        "src_lineitem": [line(100, 1, l_receiptdate="1997-01-01")]
    }
    assert export_and_list_partitions(example) == {
        "receipt_year=-1",
        "receipt_year=1996",
    }
    assert export_and_list_partitions(write_sources(tmp_path / "later", **tables)) == {
        "receipt_year=1997"
    }
    assert len(Warehouse(spark, target).unused_folders()) == 1


def test_sampled_facts_are_stored_with_their_weight(spark, messy, target):
    approx_sales_from_sample(spark, messy, target, fraction=0.25)
    assert_rows(
        Warehouse(spark, target).read(SAMPLED_FACTS).select("weight").distinct(), [(4,)]
    )
