"""Train, save and load the linear models that score individual fact rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from starmart.functions.measures import count_rows
from starmart.session import materialize
from starmart.sources.files import Folder
from starmart.sources.warehouse import Warehouse


def fit(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    slots: int,
) -> PipelineModel:
    """Fit an estimator that reads `features`, `label` and `weight` to labelled training data.

    Duplicate examples are aggregated into one weighted row, so training iterates over far fewer
    rows than there are facts. Features are hashed into `slots` buckets, which handles null and
    unseen values without a lookup. If the training data is empty, the model predicts 0.
    """
    weighted_df = training_df.groupBy(*feature_cols, "label").agg(
        count_rows().alias("weight")
    )
    weighted_df = materialize(weighted_df)
    if weighted_df.isEmpty():
        fallback_df = training_df.sparkSession.range(1).selectExpr(
            "0 AS label", "1 AS weight"
        )
        weighted_df = weighted_df.unionByName(fallback_df, allowMissingColumns=True)
    hasher = FeatureHasher(
        numFeatures=slots, inputCols=list(feature_cols), outputCol="features"
    )
    return PipelineModel([hasher, estimator.fit(hasher.transform(weighted_df))])


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a model as the next version of `name`, publishing it only after the write completes."""
    model_root = Folder(warehouse.spark, f"{warehouse.location}/{name}")
    version_dir = f"model-{uuid.uuid4().hex[:8]}"
    model.save(f"{model_root.path}/{version_dir}")
    model_root.create_json(f"{model_root.last_number('.json') + 1}.json", version_dir)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest saved version of a model."""
    model_root = Folder(warehouse.spark, f"{warehouse.location}/{name}")
    latest_version = model_root.last_number(".json")
    if not latest_version:
        raise LookupError(f"no model is stored at {model_root.path}")
    return PipelineModel.load(
        f"{model_root.path}/{model_root.read_json(f'{latest_version}.json')}"
    )
