"""Spark session defaults and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_SETTINGS = {
    # Above 2,000 shuffle partitions Spark tracks only average block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# These defaults do not affect results. Values passed to spark-submit take precedence.
DEFAULT_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A hot key's rows compress so well that ten million of them stay below Spark's default 256 MB threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
}

MAX_CONCURRENT_JOBS = 9

# Maps (session, config key) to the original value followed by the active overrides.
_CONF_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = {}
_CONF_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("bateia").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in DEFAULT_SQL_CONF.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


@contextmanager
def tuned(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Override a config that does not affect results, restoring it when the last overriding `with` block exits."""
    with _CONF_LOCK:
        values = _CONF_OVERRIDES.setdefault((spark, key), [spark.conf.get(key, None)])
        values.append(str(value))
        spark.conf.set(key, values[-1])
    try:
        yield
    finally:
        with _CONF_LOCK:
            del values[values.index(str(value), 1)]
            if len(values) == 1:
                del _CONF_OVERRIDES[spark, key]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])


def cap_size_conf(
    spark: SparkSession, key: str, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap a byte-size config using `tuned`. A smaller configured value is preserved."""
    size = spark.conf.get(key, None) or str(max_bytes)
    return tuned(
        spark,
        key,
        min(
            max_bytes,
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size),
        ),
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to the items concurrently, so small tables can use the cores a large one leaves idle.

    Results are returned in the order of `items`. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
