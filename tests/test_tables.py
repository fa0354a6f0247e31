"""Tests for table overwrites, partitioning and batch appends, and for delimited record parsing."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starmart.sources.delimited import parse_records
from starmart.sources.files import Folder
from starmart.sources.specs import Layout, TableSpec
from starmart.sources.tables import Batch, MissingTableError, Table
from starmart.sources.warehouse import Warehouse
from tests.support import assert_rows, get_physical_plan

SPEC = TableSpec(
    name="stock",
    columns={"key": "bigint", "label": "string"},
    required=("key",),
    layout=Layout("tens", "key div 10"),
)


@pytest.fixture
def warehouse(spark, target) -> Warehouse:
    return Warehouse(spark, target)


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table(SPEC)


@pytest.fixture
def stock(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, label string")


def test_columns_are_matched_by_name(table, stock):
    stored_df = table.overwrite(
        stock((1, "a")).selectExpr("0 AS extra", "label", "key")
    )
    assert stored_df.dtypes == [("key", "bigint"), ("label", "string")]
    assert_rows(stored_df, [(1, "a")])


def test_reading_missing_table_raises(table):
    with pytest.raises(MissingTableError):
        table.read()
    assert_rows(table.create_if_absent().read(), [])


def test_null_in_required_column_leaves_table_unchanged(table, stock):
    table.overwrite(stock((1, "a")))
    with pytest.raises(PySparkException, match="stock.key is required"):
        table.overwrite(stock((2, "b"), (None, "c")))
    assert_rows(table.read(), [(1, "a")])


def test_reads_have_snapshot_isolation(table, stock):
    original_df = table.overwrite(stock((1, "a")))
    table.overwrite(original_df.selectExpr("key + 1 AS key", "label"))
    assert_rows(original_df, [(1, "a")])
    assert_rows(table.read(), [(2, "a")])


def test_batch_append_is_idempotent_per_writer(table, stock):
    for writer, batch_id in [
        ("east", 0),
        ("east", 1),
        ("east", 1),
        ("east", 0),
        ("west", 0),
    ]:
        table.append(stock((batch_id, writer)), Batch(writer, batch_id))
    assert_rows(table.read(), [(0, "east"), (1, "east"), (0, "west")])


def test_merge_rewrites_only_affected_partitions(warehouse, table, stock):
    table.overwrite(stock((1, "a"), (11, "b"), (12, "c"), (21, "d")))
    unaffected_files = table.read([0]).inputFiles()
    upserts_df = stock((11, "B"), (31, "E"))
    table.merge(upserts_df.union(stock((21, None))).select("key"), upserts_df)
    assert_rows(table.read(), [(1, "a"), (11, "B"), (12, "c"), (31, "E")])
    assert table.read([0]).inputFiles() == unaffected_files
    unused_folders = warehouse.unused_folders()
    assert [folder.rpartition("/")[2] for folder in unused_folders] == [
        "tens=1",
        "tens=2",
    ]


def test_job_deletes_only_its_own_superseded_versions(spark, warehouse, table, stock):
    Warehouse(spark, warehouse.location).table(SPEC).overwrite(
        stock((1, "from another job"))
    )
    versions = []
    for label in "abcde":
        versions.append(table.overwrite(stock((1, label))))
        warehouse.discard_superseded(earlier_states=1)
    assert [folder.split("-")[-2] for folder in warehouse.unused_folders()] == [
        "1",
        "5",
    ]
    assert_rows(versions[-2].union(versions[-1]), [(1, "d"), (1, "e")])


def test_partition_column_filter_prunes_partitions(spark, warehouse, table, stock):
    namespace = warehouse.create_namespace()
    table.overwrite(stock((1, "a"), (11, "b"), (21, "c")))
    table.merge(stock((11, None)).select("key"), stock((11, "B")))
    for df in (
        warehouse.read_partitioned(SPEC),
        spark.table(f"{namespace}.stock_partitioned"),
    ):
        filtered_df = df.filter("tens > 0")
        assert re.search(
            r"PartitionFilters: \[[^\]]*tens#\d+ > 0", get_physical_plan(filtered_df)
        )
        assert_rows(filtered_df, [(11, "B", 1), (21, "c", 2)])


def test_compaction_preserves_rows_and_committed_batch_ids(table, stock):
    for batch_id in range(3):
        table.append(stock((batch_id, "a")), Batch("east", batch_id))
    table.compact(most_folders=2)
    table.append(stock((2, "a")), Batch("east", 2))
    assert len(table.last_commit().folders) == 1
    assert_rows(table.read(), [(0, "a"), (1, "a"), (2, "a")])


def test_merge_preserves_existing_partition_layout(spark, table, stock):
    table.overwrite(stock((1, "a"), (12, "b")))
    other = Table(spark, table.path, replace(SPEC, layout=Layout("odd", "key % 2")))
    other.merge(stock((1, None)).select("key"), stock((1, "A")))
    assert_rows(table.read([0]), [(1, "A")])


def test_numbered_files_are_never_overwritten(spark, target):
    folder = Folder(spark, target)
    for number in range(1, 12):
        assert folder.last_number(".json") == number - 1
        folder.create_json(f"{number}.json", number)
    with pytest.raises(FileExistsError):
        folder.create_json("3.json", "other")
    assert folder.read_json("3.json") == 3


def test_parse_records_casts_fields_and_rejects_malformed_records(spark):
    # The malformed records are synthetic test data.
    expected_reasons = {
        " 007 | -1.5 | a\t| 0001-01-01 ": None,
        "-2147483648|9999999999999999.99||": None,
        "": "field_count",
        "1|2|x": "field_count",
        "1|2|x|" + "|" * 5000: "field_count",
        " |2|x|": "missing_key",
        "|two|x|": "bad_value",
        **dict.fromkeys(
            [
                f"{number}|||"
                for number in ("+1", "1.0", "2147483648", "١", '"1"', "1\t", "1\u0085")
            ]
            + [
                f"1|{amount}||"
                for amount in ("1.", ".5", "1.005", "1e3", "1,0", "1" + "0" * 16)
            ]
            + [
                f"1|||{day}"
                for day in ("1997-02-29", "0000-01-01", "1997-2-3", "1997-02-03T00")
            ],
            "bad_value",
        ),
    }
    raw_df = spark.createDataFrame(
        [(text,) for text in expected_reasons], "text string"
    )
    fields = {
        "number": "int",
        "amount": "decimal(18,2)",
        "note": "string",
        "day": "date",
    }
    parsed_df = parse_records(raw_df, "text", fields, ["number"])
    assert_rows(parsed_df.select("text", "reject_reason"), expected_reasons.items())
    assert_rows(
        parsed_df.select(*fields).dropna("all"),
        [
            (7, Decimal("-1.5"), "a\t", date(1, 1, 1)),
            (-(2**31), Decimal("9999999999999999.99"), None, None),
        ],
    )
