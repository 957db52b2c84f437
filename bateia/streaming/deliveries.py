"""Streaming jobs that derive current deliveries and missing-delivery alerts from carrier events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.kpis import flag_above, lead_time_days
from bateia.functions.text import normalize_text
from bateia.functions.times import timestamp_ntz_literal
from bateia.layers import gold, refined
from bateia.operators.joins import drop_orphans
from bateia.operators.shape import aggregate, project, union_all
from bateia.sources.audit import drop_audit_columns
from bateia.sources.schemas import LOADED_AT
from bateia.storage.tables import Table
from bateia.storage.warehouse import Warehouse
from bateia.streaming.batches import MicroBatch, StreamOptions, run_batches

_MIN_TIMESTAMP = datetime.min.isoformat()


def stream_order_delivery_upsert(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert each order's current delivery, with lead time and delay flag. Events may arrive out of order.

    The table's precedence selects the most advanced event on read, so writes do not need to read the table.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    table = Table(
        warehouse.gold,
        "streamed_order_deliveries",
        ["order_id"],
        gold.DELIVERY_PRECEDENCE,
    )

    def upsert_deliveries(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            lead_time = lead_time_days("dispatched_at", "delivered_at")
            deliveries_df = project(
                gold.chosen_deliveries(batch.rows),
                *batch.rows.columns,
                lead_time_days=lead_time,
                is_delayed=flag_above(lead_time, options.rules.sla_days),
            )
            table.apply(deliveries_df, batch.progress)

    events_df = refined.build_fact_logistics(
        options.extract(spark, source, "deliveries"), options.rules
    )
    run_batches(drop_audit_columns(events_df), table, upsert_deliveries, options)
    return table.read()


def stream_missing_delivery_alerts(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = StreamOptions(),
    allowed_hours: int = 240,
) -> DataFrame:
    """Alert on orders with no carrier event within `allowed_hours` of first being loaded.

    Deadlines are compared with the high-water mark of load times across both streams. An alert is updated
    when an event misses the deadline, and retracted if a late-arriving event's load time meets it.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    orders = Table(
        warehouse.refined,
        "streamed_order_arrivals",
        ["order_id"],
        cluster_by=["deadline"],
    )
    alerts = Table(warehouse.gold, "streamed_delivery_alerts", ["order_id"])

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(orders):
            _record_arrivals(orders, batch, allowed_hours)
        if batch.is_new_to(alerts):
            _update_alerts(alerts, orders, batch)

    headers_df, events_df = (
        options.extract(spark, source, name)
        for name in ("erp_order_headers", "deliveries")
    )
    streams = [
        project(
            headers_df, order_id=normalize_text("order_id"), first_seen_at=LOADED_AT
        ),
        project(
            events_df, order_id=normalize_text("order_ref"), first_notice_at=LOADED_AT
        ),
    ]
    run_batches(union_all(streams, fill_missing=True), alerts, process_batch, options)
    return alerts.read().filter("is_raised").drop("is_raised")


def _record_arrivals(orders: Table, batch: MicroBatch, allowed_hours: int) -> None:
    """Upsert each order's earliest header and carrier event load times, and advance the high-water mark."""
    (max_ts,) = batch.rows.agg(
        F.max(F.coalesce("first_seen_at", "first_notice_at"))
    ).first()
    as_of = max(
        orders.progress().get("clock", _MIN_TIMESTAMP),
        max_ts.isoformat() if max_ts else _MIN_TIMESTAMP,
    )

    def aggregate_arrivals(df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            ["order_id"],
            first_seen_at=F.min("first_seen_at"),
            deadline=F.min("first_seen_at")
            + F.make_dt_interval(hours=F.lit(allowed_hours)),
            first_notice_at=F.min("first_notice_at"),
            changed_in=F.lit(batch.number),
        )

    orders.merge(
        batch.rows.dropna(subset="order_id"),
        aggregate_arrivals,
        {**batch.progress, "clock": as_of},
    )


def _update_alerts(alerts: Table, orders: Table, batch: MicroBatch) -> None:
    """Evaluate alerts for past-deadline orders that changed in this batch or whose deadline has just passed."""
    as_of = orders.progress()["clock"]
    previous_as_of = alerts.progress().get("clock", _MIN_TIMESTAMP)
    deadline = F.col("deadline")
    needs_evaluation = (F.col("changed_in") == batch.number) | (
        deadline >= timestamp_ntz_literal(previous_as_of)
    )
    due_df = (
        orders.read()
        .filter((deadline < timestamp_ntz_literal(as_of)) & needs_evaluation)
        .drop("changed_in")
    )
    status_df = due_df.withColumn(
        "is_raised", F.coalesce(F.col("first_notice_at") > deadline, F.lit(True))
    )
    changes_df = status_df.filter("is_raised")
    if alerts.exists():
        changes_df = changes_df.unionByName(
            drop_orphans(
                status_df.filter(~F.col("is_raised")), alerts.read(), "order_id"
            )
        )
    alerts.apply(changes_df, {**batch.progress, "clock": as_of})
