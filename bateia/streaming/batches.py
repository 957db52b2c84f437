"""Idempotent micro-batch processing: a batch replayed after a restart has no effect."""

from collections.abc import Callable
from dataclasses import dataclass
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from bateia.config import DEFAULT_RULES, Rules
from bateia.session import tuned
from bateia.sources.extracts import stream_extract
from bateia.storage.publishing import Progress
from bateia.storage.tables import Table

_LISTING_PARALLELISM_CONF_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming job.

    Without `every`, the job processes all available files and returns. With a trigger interval such as
    '5 minutes', it polls for new files until it is stopped.
    """

    every: str | None = None
    files_per_batch: int = 10_000
    rules: Rules = DEFAULT_RULES

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to `files_per_batch` new files per trigger."""
        # Raise maxFileAge: by default Spark ignores files more than a week older than the newest one.
        return spark.readStream.options(
            maxFileAge="36500d", maxFilesPerTrigger=self.files_per_batch
        )

    def extract(
        self, spark: SparkSession, source_dir: str | PathLike, name: str
    ) -> DataFrame:
        """Read a raw table from an extract directory as a streaming DataFrame."""
        return stream_extract(self.reader(spark), fspath(source_dir), name)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. `rows` is not cached, so each action rescans the batch's files."""

    rows: DataFrame
    number: int

    @property
    def progress(self) -> Progress:
        """The progress marker to commit with this batch."""
        return {"batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return False if this batch was already committed to `table`, as on a replay after a restart."""
        return table.progress().get("batch", -1) < self.number


def run_batches(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[MicroBatch], None],
    options: StreamOptions,
) -> None:
    """Call `process_batch` on each micro-batch, resuming from the checkpoint for `table`.

    The checkpoint is stored in the table's directory so that both are deleted together. If no file
    has ever arrived, `process_batch` is called with an empty batch to create the table.
    """
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    spark = stream_df.sparkSession
    # Cap listing parallelism: by default Spark runs one task per file in the batch, each reporting to the driver.
    with tuned(
        spark, _LISTING_PARALLELISM_CONF_KEY, spark.sparkContext.defaultParallelism
    ):
        query = (
            stream_df.writeStream.foreachBatch(
                lambda df, batch_id: process_batch(MicroBatch(df, batch_id + 1))
            )
            .option("checkpointLocation", f"{table.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if not table.exists():
        process_batch(MicroBatch(spark.createDataFrame([], stream_df.schema), 0))
