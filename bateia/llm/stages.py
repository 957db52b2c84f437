"""Checkpointing to shared storage, to limit a long job's disk usage and let it resume after an interruption."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.operators.tasks import map_column
from bateia.storage import files
from bateia.storage.scratch import materialize

MAX_FILTER_BITS = 1 << 28

_BITS_PER_HASH = 32
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and let Spark delete its upstream shuffle files immediately.

    Later steps read the materialized data, even after an executor is lost. Peak disk usage is therefore
    that of the largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP) == "true":
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, "false")


def read_or_compute_stage(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a completed checkpoint under `folder`, first writing one from `compute` if none exists.

    Each attempt writes to its own subfolder, so partial output is never read or overwritten.
    """
    attempt_paths = (f"{folder}/{name}" for name in files.list_names(spark, folder))
    path = next(
        (path for path in attempt_paths if files.exists(spark, f"{path}/_SUCCESS")),
        None,
    )
    if path is None:
        path = f"{folder}/{uuid4().hex}"
        compute().write.parquet(path)
    return spark.read.parquet(files.escape_glob(path))


def build_bloom_filter(
    hashes: DataFrame, column: str, num_probe_rows: int = 0
) -> Column:
    """Build a join pre-filter that matches every 64-bit hash in `column`, with a false positive rate of about 1/30.

    Each lookup tests one bit of a bitmap capped at `MAX_FILTER_BITS`. Overfilling it only adds false positives.
    Given `num_probe_rows`, the bitmap grows so that expected false positives do not outnumber the hashes.
    """
    num_words = (
        min(max(hashes.count() * _BITS_PER_HASH, num_probe_rows), MAX_FILTER_BITS) // 64
        + 1
    )
    words = hashes.groupBy(F.expr(f"pmod({column} >> 6, {num_words})")).agg(
        F.expr(f"bit_or(1L << int({column} & 63))")
    )
    bitmap, (word_indices, bits) = (
        np.zeros(num_words, np.int64),
        words.toArrow().columns,
    )
    bitmap[word_indices.to_numpy()] = bits.to_numpy()
    broadcast_bitmap = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(batch: pa.Array) -> Iterator[np.ndarray]:
        values = batch.to_numpy()
        yield broadcast_bitmap.value[(values >> 6) % num_words] >> (
            values & 63
        ) & 1 == 1

    return map_column(F.col(column), might_contain, "boolean")
