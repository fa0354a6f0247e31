"""Test that approximate results are within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from starmart.approx.distinct import approx_distinct_buyers, approx_source_profile
from starmart.approx.distributions import (
    approx_heavy_keys,
    approx_order_value_quantiles,
)
from starmart.approx.sampling import approx_sales_from_sample, sample_orders
from starmart.plans.star import open_star
from tests.support import assert_rows, connect_duckdb, get_data_folder, query


@pytest.fixture(params=["messy", "sf0.1"])
def source(request, messy) -> str:
    return messy if request.param == "messy" else get_data_folder(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_source_profile(spark, source):
    profile = approx_source_profile(spark, source).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 41
    with connect_duckdb(source) as conn:
        for table, column, *stats, estimate in profile:
            *expected_stats, distinct_count = conn.execute(
                f"""SELECT count(*), count(*) - count({column}),
                           max(length({column}::VARCHAR)) FILTER (typeof({column}) = 'VARCHAR'),
                           count(DISTINCT {column})
                    FROM {table}"""
            ).fetchall()[0]
            assert stats == expected_stats and is_close(estimate, distinct_count), (
                table,
                column,
            )


def test_distinct_buyers(spark, source):
    exact_sql = """
        SELECT brand, coalesce(month, year, 0), count(*), count(DISTINCT customer_key)
        FROM (SELECT *, order_date_key // 100 AS month, month // 100 AS year FROM described_sales)
        WHERE order_date IS NOT NULL AND customer_key <> -1
        GROUP BY brand, ROLLUP (year, month)"""
    expected = {row[:2]: row[2:] for row in query(source, exact_sql, "described_sales")}
    rows = approx_distinct_buyers(spark, source).collect()
    assert len(rows) == len(expected)
    for row in rows:
        line_count, buyer_count = expected[row.brand, row.period_key]
        assert row.grain == {1: "all", 4: "year", 6: "month"}[len(str(row.period_key))]
        assert row.line_count == line_count and is_close(
            row.buyers_estimate, buyer_count
        )


def test_order_value_quantiles(spark, source):
    exact_sql = """
        SELECT region, list(value ORDER BY value) FROM (
            SELECT region, order_num, customer_key, coalesce(sum(net_sales), 0) AS value
            FROM described_sales GROUP BY ALL
        ) GROUP BY region"""
    values_by_region = dict(query(source, exact_sql, "described_sales"))
    rows = approx_order_value_quantiles(spark, source).collect()
    assert len(rows) == 5 * len(values_by_region)
    for region, percentile, count, value in rows:
        values = values_by_region[region]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.001 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_heavy_keys(spark, source):
    exact_sql = """
        SELECT name, value, count(*) AS n, sum(n) OVER (PARTITION BY name) AS total
        FROM (UNPIVOT sales_facts ON customer_key, part_key, receipt_date_key)
        GROUP BY name, value QUALIFY n * 100 >= total"""
    assert_rows(
        approx_heavy_keys(spark, source), query(source, exact_sql, "sales_facts")
    )


def test_sales_from_sample(spark, source):
    exact_sql = """
        SELECT region, count(*), sum(value), sum(value * value) FROM (
            SELECT region, order_num, coalesce(sum(net_sales), 0)::DOUBLE AS value
            FROM described_sales GROUP BY ALL
        ) GROUP BY region"""
    stats_by_region = {
        region: stats for region, *stats in query(source, exact_sql, "described_sales")
    }
    rows = approx_sales_from_sample(spark, source).collect()
    assert len(rows) == len(stats_by_region)
    for region, count, sample_size, estimate in rows:
        order_count, net_sales, sum_of_squares = stats_by_region[region]
        assert count == order_count and abs(
            sample_size - order_count / 10
        ) <= 3 + 2 * math.sqrt(order_count)
        assert abs(float(estimate) - net_sales) <= 18 * math.sqrt(sum_of_squares)


def test_sampling_keeps_whole_orders_and_is_deterministic_per_seed(spark, messy):
    facts_df = open_star(spark, messy).sales_facts
    sample_df = sample_orders(facts_df, 0.5, seed=7).drop("weight")
    assert_rows(facts_df.join(sample_df, "order_num", "left_semi"), sample_df)
    assert_rows(
        sample_orders(facts_df.repartition(5), 0.5, seed=7).drop("weight"), sample_df
    )
    assert (
        not sample_orders(facts_df, 0.5, seed=8)
        .join(sample_df, "order_num", "left_anti")
        .isEmpty()
    )
