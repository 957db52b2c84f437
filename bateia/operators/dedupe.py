"""Deterministic deduplication by key, independent of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest `order_by` values per key, breaking ties on the other columns.

    Nulls sort lowest, and null keys form one group. Using an aggregate means each task shuffles at most one
    row per key, and lets Spark infer that the key is unique and eliminate lookup joins with unused columns.
    """
    tiebreak_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    deduped_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreak_cols)).alias("_survivor")
    )
    return deduped_df.select(
        *(name if name in keys else f"_survivor.{name}" for name in df.columns)
    )
