"""As-of join that avoids joining each row to the full history of its key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bateia.operators.joins import attach_lookup
from bateia.operators.shape import aggregate, union_all


def join_as_of(
    df: DataFrame, changes: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` from the key's latest change on or before each row's date, or null if there is none.

    `changes` must have one row per key and date. The window runs over each key's distinct dates only,
    so hot keys do not skew it. `df` is scanned twice.
    """
    events = union_all(
        [changes.select(key, date_col, value_col), df.select(key, date_col)],
        fill_missing=True,
    )
    daily_df = aggregate(
        events.dropna(subset=[key, date_col]),
        [key, date_col],
        **{value_col: F.max(value_col)}
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return attach_lookup(
        df,
        daily_df.withColumn(
            value_col, F.last(value_col, ignorenulls=True).over(window)
        ),
        [key, date_col],
    )
