"""Streaming jobs that maintain the support fact table and sliding-window ticket counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.numbers import zero_if_null
from bateia.layers import gold, refined
from bateia.operators.joins import drop_orphans, splittable_join
from bateia.operators.shape import aggregate
from bateia.sources.audit import drop_audit_columns
from bateia.storage.tables import Table
from bateia.storage.warehouse import Warehouse
from bateia.streaming.batches import MicroBatch, StreamOptions, run_batches

_CREATED_ON = "_created_on"
_WINDOW_KEYS = ["window_start", "window_end", "occurrence_type"]


def _read_ticket_stream(
    spark: SparkSession, source: str, options: StreamOptions
) -> DataFrame:
    tickets_df = refined.build_fact_occurrences(
        options.extract(spark, source, "support_tickets"), options.rules
    )
    return gold.build_fct_customer_experience(tickets_df, options.rules).withColumn(
        _CREATED_ON, F.to_date("created_at")
    )


def stream_dedupe_tickets(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append each distinct ticket state to the support fact table, dropping duplicates however late they arrive.

    Duplicates share a creation time, so a batch is compared only with existing tickets from the same
    dates. The table is clustered by creation date, so the scan skips data from other dates.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    fact_table = Table(
        warehouse.gold, "streamed_customer_experience", cluster_by=[_CREATED_ON]
    )

    def append_deduplicated(batch: MicroBatch) -> None:
        if not batch.is_new_to(fact_table):
            return
        new_df = batch.rows.distinct()
        if fact_table.exists():
            (batch_dates,) = batch.rows.agg(F.collect_set(_CREATED_ON)).first()
            existing_df = fact_table.read().filter(
                F.col(_CREATED_ON).isin(batch_dates) | F.col(_CREATED_ON).isNull()
            )
            new_df = splittable_join(
                new_df, existing_df, new_df.columns, "left_anti", null_safe=True
            )
        fact_table.apply(new_df, batch.progress)

    run_batches(
        _read_ticket_stream(spark, source, options),
        fact_table,
        append_deduplicated,
        options,
    )
    return drop_audit_columns(fact_table.read())


def stream_critical_ticket_windows(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = StreamOptions(),
    window_days: int = 7,
) -> DataFrame:
    """Count distinct total and critical tickets per occurrence type in sliding windows starting each midnight.

    Distinct counts are not additive, so a state table tracks the dates seen for each ticket. A batch
    increments a window, however old, only for tickets not already counted in it.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    state_table = Table(
        warehouse.refined, "streamed_ticket_days", cluster_by=["ticket_id"]
    )
    counts_table = warehouse.gold.table("streamed_ticket_windows")

    def update_counts(batch: MicroBatch) -> None:
        # Update the counts first: they rely on the state table containing only earlier batches.
        if batch.is_new_to(counts_table):
            ticket_days_df = batch.rows.withColumn("is_counted", F.lit(False))
            if state_table.exists():
                existing_df = drop_orphans(state_table.read(), batch.rows, "ticket_id")
                ticket_days_df = ticket_days_df.unionByName(
                    existing_df.withColumn("is_counted", F.lit(True))
                )
            counts_df = _compute_ticket_increments(ticket_days_df, window_days)
            if counts_table.exists():
                counts_df = counts_df.unionByName(counts_table.read())
            agg_exprs = {
                name: F.sum(name) for name in ("ticket_count", "critical_count")
            }
            counts_table.replace(
                aggregate(counts_df, _WINDOW_KEYS, **agg_exprs), progress=batch.progress
            )
        if batch.is_new_to(state_table):
            state_table.apply(batch.rows.distinct(), batch.progress)

    tickets_df = _read_ticket_stream(spark, source, options).select(
        "ticket_id", "occurrence_type", "is_critical", _CREATED_ON
    )
    run_batches(
        tickets_df.dropna(subset=["ticket_id", _CREATED_ON]),
        counts_table,
        update_counts,
        options,
    )
    return counts_table.read()


def _compute_ticket_increments(
    ticket_days_df: DataFrame, window_days: int
) -> DataFrame:
    """Return the total and critical count increments (0 or 1) from uncounted rows, per window and ticket."""
    day = F.col(_CREATED_ON)
    windowed_df = ticket_days_df.withColumn(
        "first_day", F.explode(F.sequence(F.date_sub(day, window_days - 1), day))
    )
    tickets_df = aggregate(
        windowed_df,
        ["first_day", "occurrence_type", "ticket_id"],
        is_critical=F.max("is_critical"),
        was_critical=F.max(F.when(F.col("is_counted"), F.col("is_critical"))),
    )
    return tickets_df.select(
        F.col("first_day").cast("timestamp_ntz").alias("window_start"),
        F.date_add("first_day", window_days).cast("timestamp_ntz").alias("window_end"),
        "occurrence_type",
        F.col("was_critical").isNull().cast("int").alias("ticket_count"),
        (F.col("is_critical") - zero_if_null("was_critical")).alias("critical_count"),
    )
