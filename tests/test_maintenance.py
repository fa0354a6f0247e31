"""Tests that maintenance jobs are resumable, idempotent and rewrite only affected data."""

from __future__ import annotations

from datetime import date

import pytest

from starmart.maintenance.loads import (
    LOAD_LOG,
    LOADED_HEADERS,
    LOADED_LINES,
    append_load,
    sales_facts_append_loads,
)
from starmart.maintenance.members import (
    Type1Dimension,
    customer_surrogate_keys,
    customers_dim_pending_members,
)
from starmart.maintenance.refresh import customers_dim_refresh, warehouse_refresh
from starmart.maintenance.restatement import (
    monthly_snapshot_backfill,
    sales_facts_merge,
    warehouse_incremental_refresh,
)
from starmart.operators.calendars import Calendar
from starmart.plans.dimensions import describe_parts
from starmart.plans.jobs import parts_dim, sales_facts, warehouse_build
from starmart.plans.model import (
    FACT_TABLES,
    MONTHLY_SNAPSHOT,
    PARTS_DIM,
    SALES_FACTS,
    TABLES,
)
from starmart.quality.quarantine import REJECTED_RECORDS, line_files_load
from starmart.quality.reconciliation import layer_reconciliation
from starmart.sources.extracts import Sources
from starmart.sources.warehouse import Warehouse
from tests.samples import change, header, line, write_sources
from tests.support import (
    Outage,
    assert_matches_definition,
    assert_rows,
    failing_commit,
    query,
    get_rewritten_partitions,
)

ONE_YEAR_CALENDAR = Calendar.of_years(1996, 1996)


def test_refresh_updates_inserts_and_deletes_members(spark, example):
    assert_rows(
        customers_dim_refresh(spark, example).select("key", "region", "outcome"),
        [
            (-1, "unknown region", "unchanged"),
            (1, "EUROPE", "changed"),
            (2, None, "removed"),
            (5, "AFRICA", "added"),
        ],
    )


def test_type1_merge_ignores_stale_changes(spark, messy, target):
    parts_dim(spark, messy, target)
    dimension = Type1Dimension(Warehouse(spark, target), PARTS_DIM, describe_parts)
    cdc_df = Sources.at(spark, messy)["cdc_part"]
    newer_df = cdc_df.filter("year(changed_at) > 1997")
    older_df = cdc_df.filter("year(changed_at) <= 1997")
    with failing_commit(PARTS_DIM, number=2), pytest.raises(Outage):
        dimension.merge(newer_df, "p_partkey")
    for batch_df in (newer_df, older_df, older_df):
        dimension.merge(batch_df, "p_partkey")
    assert_matches_definition(
        dimension.members.read(), "parts_dim_after_changes", messy
    )


def test_adding_pending_members_is_idempotent(spark, messy, target):
    first_run_df = customers_dim_pending_members(spark, messy, target)
    assert_rows(customers_dim_pending_members(spark, messy, target), first_run_df)


def test_surrogate_keys_are_dense_ordered_by_load_and_stable(
    spark, messy, target, like_a_cluster
):
    keys_df = customer_surrogate_keys(spark, messy, target)
    rows = sorted(keys_df.collect(), key=lambda row: row.surrogate_key)
    assert [row.surrogate_key for row in rows] == list(range(1, len(rows) + 1))
    assert [row.first_load for row in rows] == sorted(row.first_load for row in rows)
    assert all(
        r.key_after_load_1 == (r.surrogate_key if r.first_load == 1 else None)
        for r in rows
    )
    first_load_sql = """
        SELECT c_custkey, min(load) FROM (
            SELECT c_custkey, 1 AS load FROM src_customer
            UNION SELECT c_custkey, 2 FROM cdc_customer WHERE op <> 'D'
        ) GROUP BY ALL"""
    assert_rows(
        keys_df.select("customer_key", "first_load"), query(messy, first_load_sql)
    )
    assert_rows(customer_surrogate_keys(spark, messy, target), keys_df)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, target):
    source = write_sources(
        tmp_path / "source",
        src_orders=[header(1), header(2)],
        src_lineitem=[line(1, 1, l_receiptdate="1996-05-05"), line(2, 1), line(3, 1)],
        cdc_orders=[
            change(1, "D", "1997-01-01", header(2)),
            change(2, "I", "1997-01-01", header(3)),
        ],
    )
    warehouse_build(spark, source, target, ONE_YEAR_CALENDAR)
    read_table = Warehouse(spark, target).read
    before_dfs = [read_table(spec) for spec in FACT_TABLES]
    assert_rows(
        sales_facts_merge(spark, source, target).select("order_num"), [(1,), (3,)]
    )
    for spec, before_df in zip(FACT_TABLES, before_dfs, strict=True):
        assert get_rewritten_partitions(before_df, read_table(spec)) == {
            "receipt_month=199602"
        }


def test_batched_merges_match_single_merge_and_rerun_is_noop(spark, messy, target):
    sources = Sources.at(spark, messy)
    read_table = Warehouse(spark, target).read
    warehouse_build(spark, sources, target, partition_by="year")
    for batch_id in (2, 0, 1):
        cdc_feeds = {
            name: sources[name].filter(f"change_id % 3 = {batch_id}")
            for name in ("cdc_lineitem", "cdc_orders")
        }
        sales_facts_merge(spark, sources.replacing(**cdc_feeds), target)
    merged_dfs = [read_table(spec) for spec in FACT_TABLES]
    sales_facts_merge(spark, sources, target)
    for spec, merged_df in zip(FACT_TABLES, merged_dfs, strict=True):
        assert_matches_definition(merged_df, f"{spec.name}_after_changes", messy)
        assert not get_rewritten_partitions(merged_df, read_table(spec))


def test_merge_preserves_refreshed_changes_and_resets_after_rebuild(
    spark, tmp_path, target
):
    def write_price_update(line_number: int, price: int) -> str:
        return write_sources(
            tmp_path / str(line_number),
            src_orders=[header(1)],
            src_lineitem=[line(1, 1), line(1, 2)],
            cdc_lineitem=[
                change(
                    line_number, "U", "1997-01-01", line(1, line_number, price=price)
                )
            ],
        )

    first_source = write_price_update(1, 99)
    second_source = write_price_update(2, 77)
    warehouse_refresh(spark, first_source, target, ONE_YEAR_CALENDAR)
    assert_rows(
        sales_facts_merge(spark, second_source, target).select("gross_sales"),
        [(99,), (77,)],
    )
    sales_facts(spark, second_source, target)
    assert_rows(
        sales_facts_merge(spark, second_source, target).select("gross_sales"),
        [(10,), (77,)],
    )


def test_failed_incremental_refresh_completes_on_retry(spark, messy, target):
    warehouse = Warehouse(spark, target)
    with failing_commit(SALES_FACTS, number=2), pytest.raises(Outage):
        warehouse_incremental_refresh(spark, messy, target)
    assert_matches_definition(warehouse.read(SALES_FACTS), "sales_facts", messy)

    warehouse_incremental_refresh(spark, messy, target)
    sales_facts_merge(spark, messy, target)
    for spec in TABLES:
        view_df = spark.table(f"{warehouse.namespace}.{spec.name}")
        assert_matches_definition(view_df, f"{spec.name}_after_changes", messy)
        assert_rows(warehouse.read(spec), view_df)


def test_backfill_rewrites_only_target_months(spark, messy, target):
    warehouse_build(spark, messy, target)
    before_df = Warehouse(spark, target).read(MONTHLY_SNAPSHOT)
    first_run_df = monthly_snapshot_backfill(spark, messy, target)
    assert_rows(monthly_snapshot_backfill(spark, messy, target), first_run_df)
    expected_partitions = {f"receipt_month={month}" for month in range(199701, 199707)}
    assert get_rewritten_partitions(before_df, first_run_df) == expected_partitions


def test_reconciliation_detects_faulty_snapshot_builder(spark, example, monkeypatch):
    monkeypatch.setattr(
        "starmart.plans.facts.sum_on_calendar", lambda df, *_: df.limit(0)
    )
    march_df = layer_reconciliation(spark, example).filter("receipt_month_key = 199603")
    assert_rows(
        march_df.select("fact_gross", "daily_gross", "monthly_gross"), [(10, 0, 0)]
    )


def test_incremental_loads_append_new_rows_after_compaction(spark, messy, target):
    sources = Sources.at(spark, messy)
    warehouse = Warehouse(spark, target)

    def get_sources_loaded_before(year: int) -> Sources:
        return Sources(
            spark, lambda name: sources[name].filter(f"year(loaded_at) < {year}")
        )

    sales_facts_append_loads(
        spark, get_sources_loaded_before(1997), target, [date(1995, 1, 1)]
    )
    for spec in (LOADED_HEADERS, LOADED_LINES, SALES_FACTS):
        warehouse.table(spec).compact(most_folders=0)
    sales_facts_append_loads(
        spark, get_sources_loaded_before(1998), target, [date(1995, 1, 1)]
    )
    load_log_df = sales_facts_append_loads(
        spark, sources, target, [date(1995, 1, 1), date(1998, 6, 1)]
    )
    assert load_log_df.count() == 5
    assert_matches_definition(warehouse.read(SALES_FACTS), "sales_facts", messy)

    with pytest.raises(ValueError, match="inside a load"):
        sales_facts_append_loads(spark, sources, target, [date(1996, 1, 1)])
    backdated_df = sources["src_orders"].union(sources["src_orders"].limit(1))
    with pytest.raises(ValueError, match="earlier rows were added"):
        sales_facts_append_loads(
            spark, sources.replacing(src_orders=backdated_df), target, []
        )


def test_retried_load_appends_no_duplicates(spark, messy, target):
    with failing_commit(LOAD_LOG, number=3), pytest.raises(Outage):
        sales_facts_append_loads(spark, messy, target)
    warehouse = Warehouse(spark, target)
    files_before_retry = warehouse.read(SALES_FACTS).inputFiles()

    load_log_df = sales_facts_append_loads(spark, messy, target)
    assert_matches_definition(load_log_df, "sales_facts_append_loads", messy)
    assert_matches_definition(warehouse.read(SALES_FACTS), "sales_facts", messy)
    assert set(files_before_retry) < set(warehouse.read(SALES_FACTS).inputFiles())


def test_append_load_rejects_gaps_and_fact_table_from_another_job(
    spark, example, target
):
    source_dfs = Sources.at(spark, example).open("src_lineitem", "src_orders")
    with pytest.raises(ValueError, match="load 1 must finish"):
        append_load(Warehouse(spark, target), 2, *source_dfs)
    sales_facts(spark, example, target)
    with pytest.raises(ValueError, match="not written by these loads"):
        append_load(Warehouse(spark, target), 1, *source_dfs)


def test_line_files_load_is_idempotent(spark, messy, target):
    with failing_commit(REJECTED_RECORDS), pytest.raises(Outage):
        line_files_load(spark, messy, target)
    line_files_load(spark, messy, target)
    assert_matches_definition(
        line_files_load(spark, messy, target), "line_files_load", messy
    )
