"""Streaming load volume monitoring for the nightly feeds."""

from pyspark.sql import DataFrame, SparkSession

from bateia.operators.shape import union_all
from bateia.quality.volumes import (
    NIGHTLY_FEEDS,
    filter_alert_days,
    to_load_counts,
    classify_daily_volumes,
)
from bateia.storage.warehouse import Warehouse
from bateia.streaming.batches import MicroBatch, StreamOptions, run_batches


def stream_load_volume_alerts(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = StreamOptions(),
    baseline_days: int = 7,
    factor: int = 2,
) -> DataFrame:
    """Maintain alerts for missed, low-volume and high-volume loads, processing only new files.

    Each batch is added to the stored daily counts and all days are reclassified, so a late-arriving
    file clears the alert raised by its absence.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    history = warehouse.gold.table("streamed_load_volumes")
    alerts = warehouse.gold.table("streamed_load_alerts")

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(history):
            counts_df = batch.rows
            if history.exists():
                counts_df = counts_df.unionByName(
                    history.read().select(*counts_df.columns)
                )
            history.replace(
                classify_daily_volumes(counts_df, baseline_days, factor),
                progress=batch.progress,
            )
        alerts.replace(filter_alert_days(history.read()))

    feeds_df = union_all(
        to_load_counts(name, options.extract(spark, source, name))
        for name in NIGHTLY_FEEDS
    )
    run_batches(feeds_df, history, process_batch, options)
    return alerts.read()
