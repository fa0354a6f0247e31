"""Tests that streaming output is independent of batching, input order and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from starmart.plans.dimensions import build_date_members
from starmart.plans.model import (
    CUSTOMERS_DIM,
    DAILY_SNAPSHOT,
    DEFAULT_CALENDAR,
    MONTHLY_SNAPSHOT,
    SALES_FACTS,
)
from starmart.sources.extracts import Sources
from starmart.sources.warehouse import Warehouse
from starmart.streaming import customers, facts, lines, matching
from starmart.streaming.feeds import process_available, read_inbox_stream
from tests.samples import change, header, line, write_sources, write_table
from tests.support import assert_matches_definition, assert_rows, failing_commit


class Inbox:
    """A landing directory for test rows and the file stream that reads it."""

    def __init__(self, spark, base_dir: Path, name: str) -> None:
        self.name, self.path = name, base_dir / name
        self.stream = read_inbox_stream(spark, str(self.path), name)

    def deliver(self, *rows: dict) -> None:
        write_table(
            self.path / f"{len(list(self.path.iterdir()))}.parquet", self.name, rows
        )


@pytest.mark.parametrize(
    ("job", "spec", "definition"),
    [
        (facts.stream_sales_facts, SALES_FACTS, "sales_facts"),
        (facts.stream_daily_snapshot, DAILY_SNAPSHOT, "daily_sales_snapshot"),
        (lines.stream_line_dedup, lines.DISTINCT_LINES, "stream_line_dedup"),
        (lines.stream_load_monitor, lines.LOAD_WINDOWS, "stream_load_monitor"),
        (
            matching.stream_order_line_match,
            matching.MATCHED_LINES,
            "stream_order_line_match",
        ),
        (customers.stream_customers_dim, CUSTOMERS_DIM, "stream_customers_dim"),
    ],
)
def test_batch_replayed_after_sink_commit_is_applied_exactly_once(
    spark, messy, target, job, spec, definition
):
    raises_outage = pytest.raises(StreamingQueryException, match="Outage")
    with failing_commit(spec, number=2, when="after"), raises_outage:
        job(spark, messy, target, slices=2)
    assert_matches_definition(job(spark, messy, target), definition, messy)


def test_backfill_rejects_fact_table_from_another_job(spark, example, target):
    Warehouse(spark, target).table(SALES_FACTS).create_if_absent()
    with pytest.raises(ValueError, match="not written by this backfill"):
        facts.stream_sales_facts(spark, example, target)


def test_sale_identical_to_zero_fill_row_is_retained(spark, example, tmp_path, target):
    warehouse = Warehouse(spark, target)
    inbox = Inbox(spark, tmp_path, "src_lineitem")
    headers_df = Sources.at(spark, example)["src_orders"]
    dates_df = build_date_members(spark, DEFAULT_CALENDAR)
    writer = facts.snapshots_writer(warehouse, inbox.stream, headers_df, dates_df)
    inbox.deliver(line(200, 1, part=None, price=0, l_quantity=0))
    process_available(spark, writer)
    warehouse.table(facts.DAYS_WITH_UNKNOWN_SALES).compact(most_folders=0)
    inbox.deliver(line(100, 1), line(100, 2, l_receiptdate="1996-02-28"))
    process_available(spark, writer)
    daily_df = warehouse.read(DAILY_SNAPSHOT).filter(
        "receipt_date_key IN (19960228, 19960229)"
    )
    assert_rows(
        daily_df.select("receipt_date_key", "customer_key", "gross_sales"),
        [(19960228, 1, 10), (19960229, -1, 0), (19960229, 1, 10)],
    )


def test_join_interval_is_inclusive_and_unmatched_lines_expire(spark, tmp_path, target):
    warehouse = Warehouse(spark, target)
    line_inbox, header_inbox = (
        Inbox(spark, tmp_path, n) for n in ("src_lineitem", "src_orders")
    )
    writer = matching.order_match_writer(
        warehouse, line_inbox.stream, header_inbox.stream
    )
    now = datetime(1996, 4, 3)
    tick = timedelta(microseconds=1)
    interval_start = now - timedelta(90)
    interval_end = now + timedelta(7)
    after_expiry = now + timedelta(30)
    header_inbox.deliver(
        header(1, 11, loaded_at=interval_start - tick),
        header(2, 22, loaded_at=interval_start),
    )
    line_inbox.deliver(*(line(order, 1, loaded_at=now) for order in (1, 2, 3, 4)))
    process_available(spark, writer)
    header_inbox.deliver(
        header(3, 33, loaded_at=interval_end),
        header(4, 44, loaded_at=interval_end + tick),
        header(6, 66, loaded_at=after_expiry),
    )
    line_inbox.deliver(line(5, 1, loaded_at=after_expiry))
    process_available(spark, writer)
    matched_df = warehouse.read(matching.MATCHED_LINES).select(
        "order_num", "customer_key"
    )
    assert_rows(matched_df, [(1, -1), (2, 22), (3, 33), (4, -1)])


def test_snapshots_ingest_new_lines_and_recover_from_failure_between_commits(
    spark, messy, target
):
    sources = Sources.at(spark, messy)
    initial_sources = sources.replacing(
        src_lineitem=sources["src_lineitem"].filter("year(loaded_at) < 1998")
    )
    with failing_commit(MONTHLY_SNAPSHOT, number=2), pytest.raises(
        StreamingQueryException
    ):
        facts.stream_monthly_snapshot(
            spark, initial_sources, target, slices=1, partition_by="year"
        )
    monthly_df = facts.stream_monthly_snapshot(spark, sources, target, slices=1)
    assert_matches_definition(monthly_df, "monthly_sales_snapshot", messy)
    daily_df = Warehouse(spark, target).read(DAILY_SNAPSHOT)
    assert_matches_definition(daily_df, "daily_sales_snapshot", messy)


def test_open_backfill_switches_to_live_input_and_salts_newly_skewed_order(
    spark, example, tmp_path, target
):
    matching.stream_order_line_match(spark, example, target, slices=1, keep_open=True)
    live_fields = {"loaded_at": "1996-03-02T12:00"}
    Inbox(spark, tmp_path, "src_orders").deliver(header(7, 77, **live_fields))
    Inbox(spark, tmp_path, "src_lineitem").deliver(*[line(7, 1, **live_fields)] * 200)
    matched_df = matching.stream_order_line_match(
        spark, example, target, inbox=str(tmp_path)
    )
    assert_rows(
        matched_df.filter("order_num = 7").groupBy("customer_key").count(), [(77, 200)]
    )
    state_df = spark.read.load(
        f"{target}/_streams/matched_lines", "statestore", joinSide="left"
    )
    partition_counts = (
        state_df.filter("value.order_num = 7").groupBy("partition_id").count().collect()
    )
    assert (
        len(partition_counts) > 2 and max(count for _, count in partition_counts) < 100
    )
    with pytest.raises(ValueError, match="no further backfill"):
        matching.stream_order_line_match(spark, example, target, keep_open=True)


def test_closed_streams_reject_new_rows(spark, example, messy, tmp_path, target):
    sources = Sources.at(spark, example)
    matching.stream_order_line_match(spark, sources, target, slices=1)
    with pytest.raises(matching.FeedsClosedError):
        matching.stream_order_line_match(spark, sources, target, inbox=str(tmp_path))
    new_lines_df = Sources.at(spark, messy)["src_lineitem"].filter(
        "year(loaded_at) > 1996"
    )
    with pytest.raises(matching.FeedsClosedError):
        matching.stream_order_line_match(
            spark, sources.replacing(src_lineitem=new_lines_df), target
        )


def test_final_backfill_replicates_headers_only_for_skewed_orders(
    spark, tmp_path, target
):
    source = write_sources(
        tmp_path / "source",
        src_orders=[header(order) for order in range(2_000)],
        src_lineitem=[*(line(order, 1) for order in range(2_000)), *[line(7, 2)] * 200],
    )
    matched_df = matching.stream_order_line_match(spark, source, target, slices=1)
    assert_matches_definition(matched_df, "stream_order_line_match", source)
    checkpoint_path = f"{target}/_streams/matched_lines"
    header_state_df = spark.read.load(
        checkpoint_path, "statestore", joinSide="right", batchId=0
    )
    assert_rows(
        header_state_df.groupBy("value.o_orderkey").count().filter("count > 1"),
        [(7, 8)],
    )


def test_large_backfill_is_split_into_more_slices(spark, tmp_path, target, monkeypatch):
    row_overrides = [
        {"loaded_at": datetime(1996, 1, 1) + timedelta(n // 10)} for n in range(2_000)
    ]
    source = write_sources(
        tmp_path / "source",
        src_orders=[
            header(n * 7 % 2_000, **fields) for n, fields in enumerate(row_overrides)
        ],
        src_lineitem=[line(n, 1, **fields) for n, fields in enumerate(row_overrides)],
    )
    monkeypatch.setattr(matching, "MOST_SLICE_ROWS", 2_000)
    matched_df = matching.stream_order_line_match(spark, source, target, slices=1)
    assert_matches_definition(matched_df, "stream_order_line_match", source)
    assert len(list(Path(target).glob("_backfills/*/src_lineitem/slice-*"))) == 2
