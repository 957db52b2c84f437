"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). A word is a run of letters
and digits, of punctuation, or of line breaks. Unigrams and bigrams are hashed twice: verbatim and by
word shape (case, length, repetition), which generalises to words not seen in the training data.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.columns import ColumnOrName
from bateia.llm.arrays import mix64, offsets_to_row_ids, run_offsets
from bateia.llm.bands import reduce_by_band, fill_from_bands
from bateia.llm.batches import (
    END_MARK,
    Packed,
    select_id_and_text,
    slice_by_bytes,
    apply_text_udf,
)
from bateia.llm.stages import build_bloom_filter, stage
from bateia.llm.words import combine_hashes, hash_spans

_SPACE, _WORD, _PUNCTUATION, _BREAK, _END = range(5)
_BYTE_CLASSES = {
    **dict.fromkeys(b" \t\v\f\r", _SPACE),
    **dict.fromkeys(string.punctuation.encode(), _PUNCTUATION),
    ord("\n"): _BREAK,
    END_MARK: _END,
}
_BYTE_CLASS_TABLE = bytes(_BYTE_CLASSES.get(byte, _WORD) for byte in range(256))
_BYTE_CASE_TABLE = np.array(
    [bytes([byte]).isupper() + 2 * bytes([byte]).isdigit() for byte in range(256)]
)
_REPEATED_WORD = 1 << 10
_BIAS_INDEX = 0
_BATCH_BYTES = 1 << 19
_EXAMPLES_PER_BATCH = 5_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the quality classifier."""

    feature_bits: int = 18
    shards: int = 4
    """Minimum number of shards trained in parallel. Their states are averaged after each epoch."""
    shard_examples: int = 20_000
    """Approximate maximum number of labels per shard. More shards are added as needed."""
    epochs: int = 3
    min_updates: int = 1_500
    """Minimum updates per shard and epoch. A shard with fewer examples makes multiple passes."""
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.01

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss. Weights with `|z| <= l1` are zero."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier with one weight per hashed feature. The number of features is a power of two."""

    weights: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1, based only on the full text. Null text is scored as empty."""
        weights = self.weights
        feature_bits = len(weights).bit_length() - 1

        def predict_proba(texts: pa.Array) -> np.ndarray:
            features, values = hash_ngrams(texts, feature_bits)
            return _sigmoid(
                np.add.reduceat(weights[features.data] * values, features.offsets[:-1])
            )

        return apply_text_udf(text, predict_proba, "double", _BATCH_BYTES)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        spark.createDataFrame(pa.table({"weights": [self.weights]})).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Read a saved model."""
        return cls(np.array(spark.read.parquet(path).first().weights))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model on all documents that have a 0/1 label in `labels`, matched on `doc_id`.

    Null labels and ids are skipped. For duplicate ids, the labels are averaged and the lexicographically
    greatest text is used. Other columns are ignored. With no training examples, every text scores 0.5.
    """
    spark = documents.sparkSession
    shards = _build_labelled_shards(
        select_id_and_text(documents), labels, label_col, training
    )
    state = np.zeros((2, 1 << training.feature_bits))
    for epoch in range(training.epochs):
        broadcast_state = spark.sparkContext.broadcast(state)
        averaged = reduce_by_band(
            shards,
            partial(_train_shard_epoch, training, broadcast_state, epoch),
            np.mean,
            "f8",
        )
        fill_from_bands(state.ravel(), stage(averaged).collect())
        broadcast_state.destroy()
    return QualityModel(training.weights(*state))


def hash_ngrams(column: pa.Array, feature_bits: int) -> tuple[Packed, np.ndarray]:
    """Return each text's distinct feature indices and their values, `sqrt(feature count / word count)`.

    The end-of-text marker counts as a word, so even an empty text has features.
    """
    texts = Packed.marked(column)
    byte_classes = texts.translated(_BYTE_CLASS_TABLE)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    non_space_idx = np.flatnonzero(byte_classes[bounds[:-1]] != _SPACE)
    starts = bounds[non_space_idx]
    ends = bounds[non_space_idx + 1]
    word_offsets = np.searchsorted(starts, texts.offsets)
    word_hashes = hash_spans(texts.data, starts, ends)
    word_rows = offsets_to_row_ids(word_offsets).astype(np.uint64)
    is_same_row = word_rows[1:] == word_rows[:-1]

    shapes = (
        _BYTE_CASE_TABLE[texts.data[starts]]
        + 3 * _BYTE_CASE_TABLE[texts.data[ends - 1]]
    )
    shapes += 9 * np.minimum((ends - starts) // 5, 4) + 1
    shapes[1:][(word_hashes[1:] == word_hashes[:-1]) & is_same_row] = _REPEATED_WORD
    shapes = mix64(
        np.where(byte_classes[starts] == _WORD, shapes.astype(np.uint64), word_hashes)
    )

    row_prefixes = np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(
        feature_bits
    )
    word_rows <<= np.uint64(feature_bits)
    keys = [row_prefixes[:-1] + np.uint64(_BIAS_INDEX)]
    for hashes in (word_hashes, shapes):
        keys.append(word_rows + _to_feature_index(hashes, feature_bits))
        keys.append(
            (
                word_rows[1:]
                + _to_feature_index(
                    combine_hashes(hashes[:-1], hashes[1:]), feature_bits
                )
            )[is_same_row]
        )
    keys = np.sort(np.concatenate(keys))
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    features = Packed(
        (keys & np.uint64((1 << feature_bits) - 1)).astype(np.int32),
        np.searchsorted(keys, row_prefixes),
    )
    values = np.sqrt(
        np.diff(key_offsets) / np.diff(word_offsets).repeat(np.diff(features.offsets)),
        dtype=np.float32,
    )
    values[features.offsets[:-1]] = 1
    return features, values


def _to_feature_index(hashes: np.ndarray, feature_bits: int) -> np.ndarray:
    return np.maximum(
        hashes >> np.uint64(64 - feature_bits), np.uint64(_BIAS_INDEX + 1)
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _build_labelled_shards(
    documents: DataFrame, labels: DataFrame, label_col: str, training: TrainingConfig
) -> DataFrame:
    """Return (`text`, `label`) rows, one shard per partition. A single shuffle both shards and joins them."""
    doc_labels = labels.dropna(subset=["doc_id", label_col]).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = stage(
        doc_labels.agg(F.avg(label_col).cast("double").alias("label")).withColumn(
            "hash", F.xxhash64("doc_id")
        )
    )
    texts = documents.dropna(subset="doc_id").withColumn("hash", F.xxhash64("doc_id"))
    combined = texts.filter(
        build_bloom_filter(doc_labels, "hash", documents.count())
    ).unionByName(doc_labels, allowMissingColumns=True)
    num_shards = max(
        training.shards, math.ceil(doc_labels.count() / training.shard_examples)
    )
    sharded = combined.withColumn(
        "shard", F.pmod("hash", F.lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")
    examples = sharded.groupBy("shard", "doc_id").agg(
        F.max("text").alias("text"), F.max("label").alias("label")
    )
    return (
        examples.dropna()
        .sortWithinPartitions("shard", "doc_id")
        .select("text", "label")
    )


def _iter_examples(
    batches: Iterator[pa.RecordBatch], feature_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield each row's feature indices, values and label. Features are larger than the text, so they are not cached."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], _BATCH_BYTES)
    ):
        features, values = hash_ngrams(chunk["text"], feature_bits)
        for (start, end), label in zip(
            pairwise(features.offsets.tolist()), chunk["label"].to_pylist()
        ):
            yield features.data[start:end], values[start:end], label


def _train_shard_epoch(
    training: TrainingConfig,
    shared: Broadcast,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray | None:
    """Run one FTRL-Proximal epoch from the broadcast state. Return the new state, or None if the shard is empty."""
    example_iter = _iter_examples(batches, training.feature_bits)
    rng = np.random.default_rng(epoch)
    num_updates = 0
    z, grad_sq_sum = state = shared.value.copy()
    while examples := list(islice(example_iter, _EXAMPLES_PER_BATCH)):
        order = rng.permutation(max(len(examples), training.min_updates - num_updates))
        for example_idx in order % len(examples):
            features, values, label = examples[example_idx]
            old_z = z.take(features)
            old_sq_sum = grad_sq_sum.take(features)
            weights = training.weights(old_z, old_sq_sum)
            gradient = (_sigmoid(weights @ values) - label) * values
            new_sq_sum = old_sq_sum + gradient * gradient
            z[features] = (
                old_z
                + gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / training.alpha * weights
            )
            grad_sq_sum[features] = new_sq_sum
        num_updates += len(order)
        examples.clear()
    return state.ravel() if num_updates else None
