"""Daily row counts and volume anomaly detection for the nightly feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bateia.functions.kpis import first_issue
from bateia.functions.text import default_if_null
from bateia.layers.model import Source, resolve_job_io
from bateia.operators.calendar import forward_fill_daily
from bateia.operators.shape import aggregate, project, union_all
from bateia.sources.schemas import LOADED_AT
from bateia.storage.warehouse import Warehouse

NIGHTLY_FEEDS = (
    "erp_order_items",
    "erp_order_headers",
    "deliveries",
    "support_tickets",
)
ALERT_STATUSES = ("MISSING", "LOW", "HIGH")


def dq_load_volume_anomalies(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    baseline_days: int = 7,
    factor: int = 2,
) -> DataFrame:
    """Write daily row counts for each nightly feed, along with alerts for missing or anomalous loads.

    A day is LOW or HIGH if it differs from the mean of the preceding `baseline_days` by a ratio above `factor`.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    loads = union_all(to_load_counts(name, model.raw(name)) for name in NIGHTLY_FEEDS)
    history = warehouse.gold.write_table(
        classify_daily_volumes(loads, baseline_days, factor), "dq_load_volumes"
    )
    warehouse.gold.write_table(filter_alert_days(history), "dq_load_alerts")
    return history


def to_load_counts(table: str, df: DataFrame) -> DataFrame:
    """Map each raw row to its source table, load date and a `row_count` of 1."""
    return project(
        df,
        source_table=F.lit(table),
        load_date=F.to_date(LOADED_AT),
        row_count=F.lit(1),
    )


def classify_daily_volumes(
    loads: DataFrame, baseline_days: int, factor: int
) -> DataFrame:
    """Sum row counts for every day from a source's first load to its last, and assign each day a `status`."""
    daily_counts = aggregate(
        loads, ["source_table", "load_date"], rows=F.sum("row_count")
    )
    gap_filled = project(
        forward_fill_daily(daily_counts, ["source_table"], "load_date"),
        "source_table",
        load_date="date_key",
        row_count=F.when(
            F.col("date_key") == F.col("load_date"), F.col("rows")
        ).otherwise(0),
    )
    baseline_window = (
        Window.partitionBy("source_table")
        .orderBy("load_date")
        .rowsBetween(-baseline_days, -1)
    )
    baseline_sum = F.when(
        F.count("*").over(baseline_window) == baseline_days,
        F.sum("row_count").over(baseline_window),
    )
    # Compare integers so that rounding errors cannot flag a day that is exactly on a threshold.
    scaled_count = F.col("row_count") * baseline_days
    checks = {
        "MISSING": scaled_count == 0,
        "WARMUP": baseline_sum.isNull(),
        "LOW": scaled_count * factor < baseline_sum,
        "HIGH": scaled_count > baseline_sum * factor,
    }
    return project(
        gap_filled,
        "*",
        baseline=baseline_sum / baseline_days,
        status=default_if_null(first_issue(checks), "OK"),
    )


def filter_alert_days(history: DataFrame) -> DataFrame:
    """Return the days whose status is in `ALERT_STATUSES`."""
    return history.filter(F.col("status").isin(*ALERT_STATUSES))
