"""Test that the quality classifier learns only from document text and training labels."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from bateia.llm.quality import (
    QualityModel,
    TrainingConfig,
    hash_ngrams,
    train_quality_model,
)
from bateia.llm.queries import quality_scores
from tests.llm.support import EDGE_CASE_ROWS, generate_text, table

LABEL_SCHEMA = "doc_id long, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(epochs=1, shards=2, min_updates=500)


def test_features_are_independent_of_batching():
    texts = ["", "a a", "a a", "!!", "", generate_text(1, 50), "\n"]
    features, values = hash_ngrams(pa.array(texts), 18)
    for text, start, end in zip(texts, features.offsets, features.offsets[1:]):
        single_features, single_values = hash_ngrams(pa.array([text]), 18)
        assert np.array_equal(
            single_features.data, features.data[start:end]
        ) and np.array_equal(single_values, values[start:end])


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, data_root, tmp_path
):
    labels = pq.read_table(data_root / "sf0.01/labels.parquet").to_pylist()
    ground_truth = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    corrupted_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in ground_truth else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(corrupted_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.01/documents.parquet")

    held_out = [
        row
        for row in quality_scores(spark, str(tmp_path)).collect()
        if row.doc_id in ground_truth
    ]
    assert len(held_out) == len(ground_truth) and all(row.held_out for row in held_out)
    assert all(row.predicted == (row.score >= 0.3) for row in held_out)
    assert (
        np.mean([row.predicted == ground_truth[row.doc_id] for row in held_out]) >= 0.93
    )


def test_model_handles_edge_case_rows_and_round_trips_through_save_and_load(
    spark, tmp_path
):
    def generate_low_quality_text(seed: int) -> str:
        return generate_text(seed, 60).upper().replace(" ", "!! ")

    rows = [
        (n, generate_text(n, 60) if n % 2 else generate_low_quality_text(n))
        for n in range(60)
    ] + EDGE_CASE_ROWS
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (900, 0),
        (905, 1),
        (904, 0),
        (904, 1),
    ]
    documents_df = table(spark, rows)
    model = train_quality_model(
        documents_df, table(spark, labels, LABEL_SCHEMA), training=FAST_TRAINING_CONFIG
    )
    scores = documents_df.select("doc_id", model.score("text")).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert all((scores[n] > 0.5) == n % 2 for n in range(40, 60))
    assert scores[900] == scores[901] and scores[2**62] > 0.5

    model.save(spark, str(tmp_path / "model"))
    assert np.array_equal(
        QualityModel.load(spark, str(tmp_path / "model")).weights, model.weights
    )
    assert np.mean(model.weights == 0) > 0.95


def test_empty_training_set_yields_neutral_score(spark):
    model = train_quality_model(
        table(spark, []), table(spark, [], LABEL_SCHEMA), training=FAST_TRAINING_CONFIG
    )
    assert table(spark, [(1, "any text")]).select(model.score("text")).first()[0] == 0.5
    assert table(spark, []).select(model.score("text")).collect() == []


def test_training_uses_all_labelled_documents_in_large_corpus(spark):
    documents_df = spark.range(45_000).selectExpr(
        "id AS doc_id", "concat('only', id) AS text", "int(id % 2) AS quality"
    )
    model = train_quality_model(
        documents_df, documents_df, training=TrainingConfig(epochs=1, shards=2, l1=0.0)
    )
    features, _ = hash_ngrams(pa.array([f"only{n}" for n in range(45_000)]), 18)
    assert np.array_equal(np.flatnonzero(model.weights), np.unique(features.data))
