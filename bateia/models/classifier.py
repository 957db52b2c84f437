"""Train, evaluate and persist logistic regression models on categorical features."""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.operators.shape import (
    aggregate,
    create_local_df,
    alias_columns,
    project,
    union_all,
)
from bateia.storage.scratch import materialize
from bateia.storage.warehouse import Warehouse

# Feature hashing keeps the model size fixed, and null or unseen values simply have no effect.
_NUM_HASHED_FEATURES = 2**15
_SCORE_STEPS = 10_000


class ClassificationMetrics(NamedTuple):
    """Evaluation metrics for predicted probabilities on labelled rows."""

    scored_rows: int
    area_under_roc: float | None = None
    mean_probability: float | None = None
    actual_rate: float | None = None


def train(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a classifier on a 0/1 label. Identical examples are merged into one weighted row to speed up iterations."""
    weighted_df = aggregate(
        train_df, [*feature_cols, *alias_columns(label=label_col)], weight=F.count("*")
    )
    # Add one null-feature example per class so the fit is defined even for empty or single-class data.
    prior_df = create_local_df(
        train_df.sparkSession, [(0, 1), (1, 1)], "label int, weight bigint"
    )
    stages = [
        FeatureHasher(
            numFeatures=_NUM_HASHED_FEATURES,
            inputCols=list(feature_cols),
            categoricalCols=list(feature_cols),
            outputCol="features",
        ),
        LogisticRegression(
            weightCol="weight", regParam=0.001, maxIter=50, tol=1e-4, predictionCol=""
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(union_all([weighted_df, prior_df], fill_missing=True))
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted `probability` of the positive class to each row."""
    return project(
        model.transform(df), *df.columns, probability=vector_to_array("probability")[1]
    )


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str
) -> ClassificationMetrics:
    """Compute classification metrics on the labelled rows, using a fixed-size score histogram."""
    histogram = aggregate(
        predictions.dropna(subset=label_col),
        alias_columns(step=F.floor(F.col(probability_col) * _SCORE_STEPS)),
        positives=F.sum(label_col),
        negatives=F.sum(1 - F.col(label_col)),
        expected=F.sum(probability_col),
    )
    positives = negatives = probability_sum = concordant_pairs = 0
    for bucket in sorted(histogram.collect()):
        concordant_pairs += bucket.positives * (negatives + bucket.negatives / 2)
        positives += bucket.positives
        negatives += bucket.negatives
        probability_sum += bucket.expected
    row_count = positives + negatives
    if not row_count:
        return ClassificationMetrics(0)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return ClassificationMetrics(
        row_count, auc, probability_sum / row_count, positives / row_count
    )


def publish_model(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel,
    metrics: ClassificationMetrics,
) -> None:
    """Save a new model version, keeping earlier ones, and record its location and metrics in `<name>_model`."""
    location = f"{warehouse.gold.folder}/_models/{name}/{uuid4().hex}"
    model.save(location)
    schema = "location string, scored_rows bigint, area_under_roc double, mean_probability double, actual_rate double"
    warehouse.gold.write_table(
        create_local_df(warehouse.spark, [(location, *metrics)], schema),
        f"{name}_model",
    )


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model published under `name`."""
    return PipelineModel.load(
        warehouse.gold.read_table(f"{name}_model").first().location
    )
