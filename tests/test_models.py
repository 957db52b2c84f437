"""Evaluate the models on held-out data and check them for target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from bateia import SalesModel, open_model
from bateia.definitions import DefinitionRegistry
from bateia.models import classifier
from bateia.models.forecast import forecast_category_revenue
from bateia.models.order_risk import (
    dispatch_features,
    predict_delivery_delay,
    predict_order_cancellation,
)
from bateia.models.segments import Segmentation, customer_value_segments
from bateia.models.subcategories import (
    impute_product_subcategory,
    predict_subcategories,
)
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import create_local_df
from bateia.session import run_concurrently
from tests.brute_force import area_under_roc
from tests.support import collect_sorted_rows, write_extracts

DEFINITIONS = DefinitionRegistry()


def with_later_orders_changed(
    model: SalesModel, since: date, **overrides: str
) -> SalesModel:
    """Return a copy of the model with raw column values overridden for items ordered on or after `since`."""
    items = model.raw("erp_order_items")
    joined_df = attach_lookup(
        items.withColumn("key", F.upper(F.trim("order_id"))),
        model.headers,
        {"key": "order_id"},
    )
    is_later = F.col("order_date") >= since
    modified_df = joined_df.withColumns(
        {
            name: F.when(is_later, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    modified_df = modified_df.select(items.columns)
    return SalesModel(
        model.spark,
        lambda name: modified_df if name == "erp_order_items" else model.raw(name),
    )


def test_delay_model_meets_quality_thresholds_and_reproduces_scores_after_reload(
    spark, data_root, warehouse
):
    scores = predict_delivery_delay(spark, data_root / "sf0.01", warehouse)
    labels, probabilities = zip(
        *collect_sorted_rows(scores.dropna(), "actual_delayed", "delay_probability")
    )
    assert area_under_roc(labels, probabilities) >= 0.78
    assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.05
    metrics = warehouse.gold.read_table("delivery_delay_model").first()
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(labels, probabilities), abs=0.001
    )

    model = open_model(spark, data_root / "sf0.01")
    orders = attach_lookup(model.orders, model.sellers, "seller_id").withColumns(
        dispatch_features()
    )
    rescored_df = classifier.score(
        classifier.load_model(warehouse, "delivery_delay"),
        orders.join(scores, "order_id"),
    )
    assert collect_sorted_rows(
        rescored_df, "order_id", "probability"
    ) == collect_sorted_rows(scores, "order_id", "delay_probability")
    recent_scores = predict_delivery_delay(
        spark, model, warehouse, score_from=date(2025, 12, 1), retrain=False
    )
    assert (
        set()
        < set(collect_sorted_rows(recent_scores))
        < set(collect_sorted_rows(scores))
    )


def test_cancellation_model_meets_quality_thresholds_without_target_leakage(
    spark, data_root
):
    model = open_model(spark, data_root / "sf0.01")
    all_cancelled = with_later_orders_changed(
        model, date(2025, 7, 1), item_status="Cancelado"
    )
    original_rows, modified_rows = run_concurrently(
        spark,
        lambda source: collect_sorted_rows(predict_order_cancellation(spark, source)),
        [model, all_cancelled],
    )
    _, labels, probabilities = zip(*original_rows)
    assert area_under_roc(labels, probabilities) >= 0.62
    assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.03
    assert [row[2] for row in modified_rows] == pytest.approx(probabilities, abs=1e-6)


def test_forecast_beats_baseline_without_lookahead_bias(spark, data_root):
    model = open_model(spark, data_root / "sf0.1")
    inflated = with_later_orders_changed(model, date(2025, 9, 29), total_item="99999")
    original_rows, modified_rows = run_concurrently(
        spark,
        lambda m: collect_sorted_rows(forecast_category_revenue(spark, m)),
        [model, inflated],
    )
    actual, baseline, forecast = np.array(
        [row[2:] for row in original_rows], dtype=float
    ).T
    assert np.abs(forecast - actual).sum() < np.abs(baseline - actual).sum()
    assert [row[-1] for row in modified_rows] == list(forecast)


@pytest.mark.parametrize("size, accuracy", [("sf0.01", 0.5), ("sf0.1", 0.75)])
def test_imputes_subcategories_from_product_names(
    spark, data_root, warehouse, size, accuracy
):
    rows = collect_sorted_rows(
        impute_product_subcategory(spark, data_root / size, warehouse)
    )
    assert (
        np.mean([label == predicted for _, label, predicted in rows if label])
        >= accuracy
    )
    assert {predicted for *_, predicted in rows} <= {
        label for _, label, _ in rows if label
    }
    proposals = collect_sorted_rows(
        warehouse.gold.read_table("subcategory_proposals"),
        "product_id",
        "predicted_subcategory",
    )
    assert proposals == [
        (product_id, predicted) for product_id, label, predicted in rows if not label
    ]


def test_subcategory_prediction_ignores_own_label(spark):
    other_products = [
        ("P1", "CABO AZUL", "ELE", "CABOS"),
        ("P2", "PILHA AZUL", "ELE", "PILHAS"),
        ("P3", "CHÁ", "BEB", "CHÁS"),
    ]
    schema = "product_id string, product_name string, category string, known_subcategory string"

    def predict(variant: tuple) -> str:
        predictions = predict_subcategories(
            create_local_df(
                spark, [("P0", "CABO RARO", *variant), *other_products], schema
            )
        )
        return predictions.filter("product_id = 'P0'").first().predicted_subcategory

    for category, expected in (("ELE", "CABOS"), (None, "CABOS"), ("ALONE", "PILHAS")):
        variants = [
            (category, label) for label in (None, "CABOS", "PILHAS", "CHÁS", "ÚNICA")
        ]
        assert set(run_concurrently(spark, predict, variants)) == {expected}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, data_root, warehouse, size
):
    result = customer_value_segments(spark, data_root / size, warehouse)
    values = np.array([row[1:] for row in collect_sorted_rows(result)], dtype=float)
    points, segments = np.log1p(values[:, :3].clip(min=0)), values[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3, 4}
    distances = np.array(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == segments) >= 0.95
    assert np.choose(segments, distances).sum() <= 0.4 * (points**2).sum()
    assert collect_sorted_rows(
        Segmentation.load(warehouse).assign(result.drop("segment"))
    ) == collect_sorted_rows(result)
    reassigned_df = customer_value_segments(
        spark, data_root / size, warehouse, segments=2, retrain=False
    )
    assert collect_sorted_rows(reassigned_df) == collect_sorted_rows(result)


def test_fewer_customers_than_segments(spark, tmp_path):
    headers = [
        {"order_id": f"O{n}", "order_date": "2025-05-01", "customer_code": f"C{n}"}
        for n in range(3)
    ]
    items = [
        {"order_id": f"O{n}", "total_item": total}
        for n, total in enumerate(["-5", "0", "900"])
    ]
    source = write_extracts(tmp_path, erp_order_headers=headers, erp_order_items=items)
    segments = collect_sorted_rows(
        customer_value_segments(spark, source), "customer_id", "segment"
    )
    assert segments == [("C0", 0), ("C1", 0), ("C2", 1)]
