"""Exactly-once streaming ingestion of landing zone files into raw tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.functions.times import to_utc_timestamp_ntz
from bateia.operators.shape import project
from bateia.plans.ingest import (
    SourceError,
    is_watched,
    raw_records,
    rejected_lines,
    rejected_table,
)
from bateia.sources.audit import is_hidden_from_spark, input_file_path
from bateia.sources.feeds import LANDED_FEEDS, Feeds
from bateia.sources.landing import LandingZone, feed_path, some_names
from bateia.sources.listing import FileSet
from bateia.sources.schemas import REJECTED_LINE, SOURCE_FILE
from bateia.storage import files
from bateia.storage.scratch import materialized
from bateia.storage.tables import Table
from bateia.storage.warehouse import Warehouse
from bateia.streaming.batches import MicroBatch, StreamOptions, run_batches

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


def stream_feed(
    landing_dir: str,
    warehouse: Warehouse,
    name: str,
    options: StreamOptions = StreamOptions(),
    feeds: Feeds = LANDED_FEEDS,
) -> DataFrame:
    """Stream one landing zone feed, appending new records to its raw table and quarantining malformed lines.

    The stream may discover a file that is still being written, so names starting with '_' or '.' are treated
    as in-progress uploads and skipped until renamed. Such files are logged in a warning at startup.
    """
    spark, feed = warehouse.spark, feeds[name]
    table = warehouse.raw.table(name)
    quarantine = warehouse.raw.table(rejected_table(name))
    if table.exists() and not is_watched(warehouse, name):
        raise SourceError(
            f"{name} is loaded in batch; watching it as well would load its files twice"
        )
    if not feed.pattern:
        files.make_folder(spark, f"{landing_dir}/{name}")
    files_df = LandingZone.scan(spark, landing_dir, feeds).listing
    if pending_uploads := some_names(
        files_df.filter((F.col("feed") == name) & is_hidden_from_spark("file_name"))
    ):
        log.warning(
            "unfinished uploads wait until they are renamed: %s", pending_uploads
        )

    def append_if_new(batch: MicroBatch, target: Table, df: DataFrame) -> None:
        if batch.is_new_to(target):
            target.apply(df, batch.progress)

    def ingest_batch(batch: MicroBatch) -> None:
        # Coalesce: Spark plans enough tasks to read the file contents, but only names and sizes are needed here.
        with materialized(
            spark, batch.rows.coalesce(spark.sparkContext.defaultParallelism)
        ) as listing_df:
            records_df = raw_records(feed, FileSet.of(listing_df))
            if REJECTED_LINE not in records_df.columns:
                append_if_new(batch, table, records_df)
                return
            with materialized(spark, records_df) as parsed_df:
                append_if_new(
                    batch,
                    table,
                    parsed_df.filter(F.col(REJECTED_LINE).isNull()).drop(REJECTED_LINE),
                )
                append_if_new(batch, quarantine, rejected_lines(parsed_df))

    reader = options.reader(spark).option("recursiveFileLookup", True)
    file_stream_df = project(
        reader.load(
            feed_path(landing_dir, name, feed), "binaryFile", _BINARY_FILE_SCHEMA
        ),
        input_file_path().alias(SOURCE_FILE),
        size="length",
        landed_at=to_utc_timestamp_ntz(F.col("modificationTime")),
    )
    run_batches(file_stream_df, table, ingest_batch, options)
    return table.read()
