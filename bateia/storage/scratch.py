"""Intermediate results, written to the cluster's shared checkpoint directory to survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from bateia.storage import files

_INTERMEDIATES: ContextVar[list[str]] = ContextVar("intermediates")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session can do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bateia-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this process's scratch directory, which is deleted when the process exits."""
    return f"{_get_process_scratch_dir(spark, get_checkpoint_dir(spark))}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage and giving it a known size."""
    path = new_scratch_path(rows.sparkSession)
    _INTERMEDIATES.get([]).append(path)
    return _write_and_read(rows.sparkSession, rows, path)


@contextmanager
def keeping_only_last(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all results materialized in the block except the last, which no longer depends on them.

    When blocks are nested, the retained result is tracked as an intermediate of the outer block.
    """
    paths = []
    token = _INTERMEDIATES.set(paths)
    try:
        yield
    finally:
        _INTERMEDIATES.reset(token)
        _INTERMEDIATES.get([]).extend(paths[-1:])
        for path in paths[:-1]:
            _remove_scratch_dir(spark, path)


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but read the result back with `spark` and delete it when the `with` block exits.

    Streaming queries use this for each micro-batch so that scratch usage does not grow while they run.
    """
    path = new_scratch_path(spark)
    try:
        yield _write_and_read(spark, rows, path)
    finally:
        _remove_scratch_dir(spark, path)


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _get_process_scratch_dir(spark: SparkSession, parent: str) -> str:
    scratch_dir = files.qualify_path(spark, f"{parent}/bateia-{uuid4().hex}")
    files.make_folder(spark, scratch_dir)
    atexit.register(_remove_scratch_dir, spark, scratch_dir)
    return scratch_dir


def _remove_scratch_dir(spark: SparkSession, own_path: str) -> None:
    """Delete a directory created by this module. It is left behind if the JVM has already shut down at exit."""
    with suppress(Py4JError, OSError):
        fs, hadoop_path = files.locate(spark, own_path)
        fs.delete(hadoop_path, True)
