"""Tests that models beat simple baselines on held-out data without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.models import delivery, returns
from starmart.models.forecast import forecast_year, monthly_sales_forecast
from starmart.models.linear import load_model
from starmart.models.recommendations import part_recommendations, recommend_parts
from starmart.models.segments import assign_segments, customer_segments
from starmart.plans.star import open_star
from starmart.sources.warehouse import Warehouse
from tests.support import assert_rows, get_data_folder, query


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_return_risk_model_beats_part_type_baseline(spark):
    source = get_data_folder("sf0.01")
    return_rates_sql = """
        SELECT is_returned, avg(is_returned) FILTER (year(receipt_date) < 1998)
                            OVER (PARTITION BY type)
        FROM described_sales QUALIFY year(receipt_date) = 1998"""
    baseline_pdf = pd.DataFrame(query(source, return_rates_sql, "described_sales"))
    scored_pdf = returns.return_risk_model(spark, source).toPandas()
    assert len(scored_pdf) == len(baseline_pdf)
    model_auc = area_under_roc(scored_pdf.is_returned, scored_pdf.return_risk)
    assert model_auc > area_under_roc(baseline_pdf[0], baseline_pdf[1])


def test_saved_return_model_scores_messy_facts_without_labels(spark, messy, target):
    scored_df = returns.return_risk_model(spark, messy, target).select(
        "order_num", "return_risk"
    )
    assert scored_df.toPandas().return_risk.between(0, 1).all()
    star = open_star(spark, messy)
    holdout_df = star.sales_facts.filter("receipt_date_key div 10000 = 1998")
    model = load_model(Warehouse(spark, target), returns.MODEL_NAME)
    rescored_df = returns.score_returns(
        model, holdout_df.drop("is_returned", "net_sales"), star.parts_dim
    )
    assert_rows(rescored_df.select(scored_df.columns), scored_df)


def test_delivery_model_beats_median_baseline(spark):
    source = get_data_folder("sf0.01")
    median_sql = """
        SELECT median(receipt_date - order_date) FROM described_sales
        WHERE receipt_date >= order_date AND year(receipt_date) < 1998"""
    [(median_days,)] = query(source, median_sql, "described_sales")
    scored_pdf = delivery.delivery_days_model(spark, source).toPandas()
    model_mae = (scored_pdf.predicted_days - scored_pdf.actual_days).abs().mean()
    assert model_mae <= 0.8 * (median_days - scored_pdf.actual_days).abs().mean()


def test_delivery_model_scores_all_messy_holdout_facts(spark, messy):
    scored_df = delivery.delivery_days_model(spark, messy)
    expected_sql = """
        SELECT order_num, line_item_num, receipt_date - order_date FROM described_sales
        WHERE receipt_date >= order_date AND year(order_date) = 1998"""
    assert_rows(
        scored_df.drop("predicted_days"), query(messy, expected_sql, "described_sales")
    )
    assert (
        scored_df.toPandas().predicted_days.between(0, np.inf, inclusive="left").all()
    )


def test_forecast_beats_seasonal_naive_baseline(spark):
    source = get_data_folder("sf0.1")
    baseline_sql = """
        SELECT region, month_key, net_sales, abs(net_sales - prior_year_net_sales)
        FROM sales_year_over_year WHERE month_key > 199800 AND region <> 'unknown region'"""
    baseline = query(source, baseline_sql, "sales_year_over_year")
    rows = monthly_sales_forecast(spark, source).collect()
    assert_rows([row[:3] for row in rows], [row[:3] for row in baseline])
    total_abs_error = sum(
        abs(float(row.actual_net_sales) - row.forecast_net_sales) for row in rows
    )
    assert total_abs_error < sum(row[3] for row in baseline)


def test_forecast_captures_trend_and_seasonality_without_leakage(spark):
    def generate_sales(scale: int, year: int, month: int) -> float:
        return scale * (100 + 12 * (year - 1993) + month) * (1.5 if month == 7 else 1.0)

    sales_df = spark.createDataFrame(
        [
            (region, date(year, month, 1), generate_sales(scale, year, month))
            for region, scale in (("NORTH", 1), (None, 3))
            for year in range(1993, 1999)
            for month in range(1, 13)
        ],
        "region string, month date, net_sales double",
    )
    forecast_df = forecast_year(sales_df, 1998)
    rows = forecast_df.collect()
    assert len(rows) == 24
    assert all(row.forecast == pytest.approx(row.net_sales, rel=0.02) for row in rows)
    altered_df = sales_df.withColumn(
        "net_sales", F.expr("IF(year(month) = 1998, -1, net_sales)")
    )
    assert_rows(
        forecast_year(altered_df, 1998).drop("net_sales"), forecast_df.drop("net_sales")
    )


def test_segments_have_lower_inertia_than_net_sales_quantiles(spark):
    source = get_data_folder("sf0.01")
    rfm_scores = query(
        source, "FROM customer_rfm_scores ORDER BY customer_key", "customer_rfm_scores"
    )
    rows = sorted(customer_segments(spark, source).collect())
    assert [row[:4] for row in rows] == [row[:4] for row in rfm_scores]

    log_features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    points = (log_features - log_features.mean(0)) / log_features.std(0)

    def compute_squared_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centroids = np.array([points[labels == label].mean(0) for label in range(1, 6)])
        sq_dists = ((points[:, None] - centroids) ** 2).sum(2)
        return sq_dists[np.arange(len(points)), labels - 1], sq_dists.min(1)

    assert {row.segment for row in rows} == {1, 2, 3, 4, 5}
    assigned_dists, nearest_dists = compute_squared_distances(
        np.array([row.segment for row in rows])
    )
    baseline_dists, _ = compute_squared_distances(
        np.array([row[-1] for row in rfm_scores])
    )
    assert (
        assigned_dists <= nearest_dists
    ).mean() >= 0.95 and assigned_dists.sum() <= 0.75 * baseline_dists.sum()


def test_identical_points_get_same_segment(spark):
    df = spark.createDataFrame(
        [(1, -5), (1, 0), (1, 90), (1, 90)], "constant int, sales int"
    )
    segments = [
        row.segment
        for row in sorted(assign_segments(df, df.columns, 5, seed=1).collect())
    ]
    assert segments[0] == segments[1] != segments[2] == segments[3]


def get_purchases_by_customer(source: str, year_condition: str) -> dict[int, set[int]]:
    purchases_sql = f"""
        SELECT customer_key, list(part_key) FROM described_sales
        WHERE customer_key <> -1 AND part_key <> -1 AND year(order_date) {year_condition} GROUP BY ALL"""
    return {
        customer: set(parts)
        for customer, parts in query(source, purchases_sql, "described_sales")
    }


def get_validated_recommendations(spark, source: str) -> dict[int, set[int]]:
    train_purchases = get_purchases_by_customer(source, "< 1998")
    catalog = set().union(*train_purchases.values())
    recommendations = defaultdict(list)
    for row in sorted(part_recommendations(spark, source).collect()):
        recommendations[row.customer_key].append(row)
    assert recommendations.keys() <= train_purchases.keys()
    for customer, parts in train_purchases.items():
        rows, candidates = recommendations[customer], catalog - parts
        assert [row.position for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.part_key for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        customer: {row.part_key for row in rows}
        for customer, rows in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark):
    source = get_data_folder("sf0.01")
    train_purchases = get_purchases_by_customer(source, "< 1998")
    holdout_purchases = get_purchases_by_customer(source, "= 1998")
    buyer_counts = Counter(part for parts in train_purchases.values() for part in parts)
    ranked_parts = sorted(buyer_counts, key=lambda part: (-buyer_counts[part], part))
    baseline = {
        customer: set([part for part in ranked_parts if part not in parts][:10])
        for customer, parts in train_purchases.items()
    }

    def count_hits(recommendations: dict[int, set[int]]) -> int:
        return sum(
            len(parts & holdout_purchases.get(customer, set()))
            for customer, parts in recommendations.items()
        )

    assert count_hits(get_validated_recommendations(spark, source)) > count_hits(
        baseline
    )


def test_recommendations_are_complete_for_customers_with_few_candidates(
    spark, messy, like_a_cluster
):
    lengths = set(map(len, get_validated_recommendations(spark, messy).values()))
    assert 10 in lengths and min(lengths) < 10


def test_recommendations_use_purchases_beyond_top_five_parts(spark):
    staples = [1, 2, 3, 4, 5] * 4
    garden = range(100, 110)
    kitchen = range(200, 210)
    baskets = {
        customer: [*staples, *(kitchen if customer % 2 else garden)]
        for customer in range(20)
    }
    baskets |= {50: [*staples, *garden[1:]], 51: [*staples, *kitchen[1:]]}
    purchases = [
        (customer, part) for customer, parts in baskets.items() for part in parts
    ]
    facts_df = spark.createDataFrame(purchases, "customer_key bigint, part_key bigint")
    recommendations_df = recommend_parts(facts_df, top=1).filter("customer_key >= 50")
    assert_rows(
        recommendations_df.select("customer_key", "part_key"), [(50, 100), (51, 200)]
    )
