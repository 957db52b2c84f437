"""Predict the risk of late delivery and order cancellation.

Both models train on orders before `score_from` and score those on or after it, so the reported metrics
come from an out-of-time holdout. With `retrain=False`, the last published model is used for scoring.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.layers.model import Source, resolve_job_io
from bateia.models import classifier
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import project
from bateia.storage.scratch import materialize
from bateia.storage.warehouse import Warehouse

SCORE_FROM = date(2025, 7, 1)


def dispatch_features() -> dict[str, Column]:
    """Return the order and seller features available at dispatch."""
    return {
        "carrier": F.col("carrier_name"),
        "mode": F.col("shipping_mode"),
        "region": F.col("region_name"),
        "month": F.month("dispatched_at"),
        "weekday": F.weekday("dispatched_at"),
        "shift": F.floor(F.hour("dispatched_at") / 6),
    }


def placement_features() -> dict[str, Column]:
    """Return the order and seller features available when the order is placed."""
    return {
        "channel": F.col("channel_name"),
        "month": F.month("order_date"),
        "size_band": F.floor(F.log2("item_count")),
        "value_band": F.floor(F.log10(F.greatest("gross_value", F.lit(1)))),
    }


def predict_delivery_delay(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    score_from: date = SCORE_FROM,
    retrain: bool = True,
) -> DataFrame:
    """Predict the probability, as of dispatch, that an order misses its delivery SLA."""
    model, warehouse = resolve_job_io(spark, source, warehouse)
    orders = attach_lookup(model.orders, model.sellers, "seller_id").withColumns(
        {
            "day": F.to_date("dispatched_at"),
            "outcome": F.when(F.col("lead_time_days").isNotNull(), F.col("is_delayed")),
        }
    )
    scores = _train_and_score(
        warehouse, "delivery_delay", orders, dispatch_features(), score_from, retrain
    )
    return project(
        scores, "order_id", actual_delayed="outcome", delay_probability="probability"
    )


def predict_order_cancellation(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    score_from: date = SCORE_FROM,
    retrain: bool = True,
) -> DataFrame:
    """Predict the probability, as of order placement, that all items in an order are cancelled."""
    model, warehouse = resolve_job_io(spark, source, warehouse)
    orders = attach_lookup(model.orders, model.sellers, "seller_id").withColumns(
        {"day": F.col("order_date"), "outcome": F.col("is_cancelled")}
    )
    scores = _train_and_score(
        warehouse,
        "order_cancellation",
        orders,
        placement_features(),
        score_from,
        retrain,
    )
    return project(
        scores, "order_id", actual_cancelled="outcome", cancel_probability="probability"
    )


def _train_and_score(
    warehouse: Warehouse,
    name: str,
    orders: DataFrame,
    features: Mapping[str, Column],
    score_from: date,
    retrain: bool,
) -> DataFrame:
    """Train or load a model of `outcome`, then write scores for orders on or after `score_from`.

    A retrained model is published along with its holdout metrics.
    """
    examples = materialize(
        project(
            orders,
            "order_id",
            "outcome",
            is_scored=F.col("day") >= score_from,
            **features,
        )
    )
    train_df = examples.filter(~F.col("is_scored") & F.col("outcome").isNotNull())
    model = (
        classifier.train(train_df, list(features), "outcome")
        if retrain
        else classifier.load_model(warehouse, name)
    )
    scores = classifier.score(model, examples.filter("is_scored")).select(
        "order_id", "outcome", "probability"
    )
    saved_scores = warehouse.gold.write_table(scores, f"{name}_scores")
    if retrain:
        classifier.publish_model(
            warehouse,
            name,
            model,
            classifier.evaluate_predictions(saved_scores, "outcome", "probability"),
        )
    return saved_scores
