"""Predict a line item's delivery lead time, in days from order to receipt."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import days_between, year_from_key
from starmart.models.linear import fit, save_model
from starmart.operators.calendars import Calendar
from starmart.operators.star import lookup, join_dimensions
from starmart.plans.facts import build_fact_rows
from starmart.plans.model import DEFAULT_CALENDAR
from starmart.plans.star import DerivedStar
from starmart.sources.extracts import Extracts, Sources
from starmart.sources.warehouse import Warehouse

MODEL_NAME = "delivery_days_model"

# Use only features that are available at order time.
FEATURES = ("promise", "ship_mode", "priority", "region")
# Promised lead times are bucketed on a log scale, with one coefficient per bucket. A placeholder
# date a century ahead simply falls into its own bucket, so predictions do not need to be capped.
BUCKETS_PER_DOUBLING = 6


def train_delivery_model(facts: DataFrame, customers_dim: DataFrame) -> PipelineModel:
    """Fit a regression for `actual_days` on facts that include `l_shipmode` and `o_orderpriority`.

    The label is log-transformed to limit the influence of rare, very late deliveries.
    """
    training_df = _with_features(facts, customers_dim).withColumn(
        "label", F.log1p("actual_days")
    )
    estimator = LinearRegression(weightCol="weight", regParam=1e-3, maxIter=40)
    return fit(training_df, FEATURES, estimator, slots=2**16)


def predict_delivery(
    model: PipelineModel, facts: DataFrame, customers_dim: DataFrame
) -> DataFrame:
    """Add a non-negative `predicted_days` column to the facts."""
    predictions = model.transform(_with_features(facts, customers_dim))
    return predictions.selectExpr(
        *facts.columns, "greatest(expm1(prediction), 0) AS predicted_days"
    )


def delivery_days_model(
    spark: SparkSession,
    source: Extracts,
    target: str | None = None,
    year: int = 1998,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Train on line items received before `year`, save the model, and score that year's orders."""
    sources = Sources.at(spark, source)
    customers_dim = DerivedStar(sources).customers_dim
    delivered_facts = (
        build_fact_rows(
            sources["src_lineitem"],
            sources["src_orders"],
            ["l_shipmode", "o_orderpriority"],
        )
        .filter(calendar.holds("order_date_key", "receipt_date_key"))
        .withColumn("actual_days", days_between("order_date_key", "receipt_date_key"))
        .filter("receipt_date_key >= order_date_key")
    )
    model = train_delivery_model(
        delivered_facts.filter(year_from_key("receipt_date_key") < year), customers_dim
    )
    with Warehouse(spark, target).run() as warehouse:
        save_model(warehouse, MODEL_NAME, model)
    scoring_df = delivered_facts.filter(year_from_key("order_date_key") == year)
    return predict_delivery(model, scoring_df, customers_dim).select(
        "order_num", "line_item_num", "actual_days", "predicted_days"
    )


def _with_features(facts: DataFrame, customers_dim: DataFrame) -> DataFrame:
    # A promised date already reflects ship mode and priority, so cross both with the promise status
    # to learn separate coefficients for line items without one.
    promise_status_expr = "IF(promised_days >= 0, 'promised', 'open')"
    duration_bucket_expr = f"round({BUCKETS_PER_DOUBLING} * log2(1 + promised_days))"
    return (
        join_dimensions(facts, lookup("customer_key", customers_dim, "region"))
        .withColumn("promised_days", days_between("order_date_key", "commit_date_key"))
        .selectExpr(
            "*",
            f"concat_ws(' ', {promise_status_expr}, {duration_bucket_expr}) AS promise",
            f"concat_ws(' ', {promise_status_expr}, l_shipmode) AS ship_mode",
            f"concat_ws(' ', {promise_status_expr}, o_orderpriority) AS priority",
        )
    )
