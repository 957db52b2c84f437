"""Calendar dimension and gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bateia.functions.columns import ColumnOrName
from bateia.operators.shape import project


def date_parts(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the calendar attributes of a date, keyed by column name. Month names are in English."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "quarter": F.quarter(date_col),
    }


def calendar_dim(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build a calendar dimension with one row per day from `start` to `end`, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    dates = project(offsets, date_key=F.date_add(F.lit(start), F.col("id").cast("int")))
    return dates.withColumns(date_parts("date_key"))


def forward_fill_daily(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    since: Column | None = None,
    until: Column | None = None,
) -> DataFrame:
    """Forward-fill each row to every `date_key` from its own date to the day before the key's next row.

    Optionally backfill each key's first row to `since` and extend its last row through `until`. `df` must have
    at most one row per key and date, so window partitions are bounded by the date range, not the data volume.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    start_date = F.coalesce(
        F.when(F.lag(date_col).over(window).isNull(), since), F.col(date_col)
    )
    end_date = F.coalesce(
        F.date_sub(F.lead(date_col).over(window), 1), F.lit(until), F.col(date_col)
    )
    date_ranges = df.withColumn("date_key", F.sequence(start_date, end_date))
    return date_ranges.withColumn("date_key", F.explode("date_key"))
