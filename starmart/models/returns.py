"""Predict the probability that a received line item is returned."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import year_from_key, all_keys_known
from starmart.models.linear import fit, save_model
from starmart.operators.star import lookup, join_dimensions
from starmart.plans.star import StarSource, open_star
from starmart.sources.warehouse import Warehouse

MODEL_NAME = "return_risk_model"

# Exclude net sales to avoid target leakage: they are 0 for every returned line item.
FEATURES = ("type", "discount_rate", "is_late")


def train_return_model(facts: DataFrame, parts_dim: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `is_returned` on part type, discount and late delivery."""
    training_df = _with_features(facts, parts_dim).withColumnRenamed(
        "is_returned", "label"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, tol=1e-4, maxIter=50
    )
    return fit(training_df, FEATURES, estimator, slots=2**14)


def score_returns(
    model: PipelineModel, facts: DataFrame, parts_dim: DataFrame
) -> DataFrame:
    """Add the predicted return probability to the facts as `return_risk`."""
    predictions = model.transform(_with_features(facts, parts_dim))
    return predictions.select(
        *facts.columns, vector_to_array("probability")[1].alias("return_risk")
    )


def return_risk_model(
    spark: SparkSession, source: StarSource, target: str | None = None, year: int = 1998
) -> DataFrame:
    """Train on line items received before `year`, save the model, and score that year's items."""
    star = open_star(spark, source)
    received_facts = star.sales_facts.filter(star.calendar.holds("receipt_date_key"))
    receipt_year = year_from_key("receipt_date_key")
    model = train_return_model(
        received_facts.filter(receipt_year < year), star.parts_dim
    )
    with Warehouse(spark, target).run() as warehouse:
        save_model(warehouse, MODEL_NAME, model)
    predictions = score_returns(
        model, received_facts.filter(receipt_year == year), star.parts_dim
    )
    return predictions.select(
        "order_num", "line_item_num", "part_key", "is_returned", "return_risk"
    )


def _with_features(facts: DataFrame, parts_dim: DataFrame) -> DataFrame:
    return join_dimensions(facts, lookup("part_key", parts_dim, "type")).withColumns(
        {
            "discount_rate": F.expr(
                "CAST(IF(discount BETWEEN 0 AND 1, discount, 0) AS DOUBLE)"
            ),
            "is_late": F.when(
                all_keys_known("commit_date_key"),
                F.expr("receipt_date_key > commit_date_key"),
            ),
        }
    )
