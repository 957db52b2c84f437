"""Z-order sort key that clusters rows on multiple columns for file skipping."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 5
_SAMPLE_ROWS = 4096


def z_order(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a Z-order key by interleaving the bits of each column's quantile bucket index.

    A lexicographic sort only helps filters on the leading column. When sorted by this key, each file
    covers a narrow range of every column. Bucket boundaries come from a sample of a few thousand
    rows, which affects only the data layout.
    """
    sample = (
        df.select(*columns)
        .sample(_SAMPLE_ROWS / max(df.count(), _SAMPLE_ROWS), seed=0)
        .collect()
    )
    codes = []
    for column_index, column in enumerate(columns):
        values = sorted(row[column] for row in sample if row[column] is not None)
        lower_bounds = {
            values[bucket * len(values) >> _BUCKET_BITS]: bucket
            for bucket in range(2**_BUCKET_BITS)
            if values
        }
        buckets = [
            (bound, _spread_bits(bucket, len(columns)) << column_index)
            for bound, bucket in lower_bounds.items()
        ]
        codes.append(_bucket_code(F.col(column), buckets) if buckets else F.lit(0))
    return reduce(operator.add, codes)


def _spread_bits(bucket: int, stride: int) -> int:
    """Space the bits of `bucket` `stride` positions apart, for interleaving with the other columns."""
    return sum((bucket >> bit & 1) << (bit * stride) for bit in range(_BUCKET_BITS))


def _bucket_code(value: Column, buckets: Sequence[tuple[object, int]]) -> Column:
    """Binary-search for the code of the last bucket whose lower bound is <= `value`. Nulls go in the first bucket."""
    if len(buckets) == 1:
        return F.lit(buckets[0][1])
    middle = len(buckets) // 2
    upper = _bucket_code(value, buckets[middle:])
    lower = _bucket_code(value, buckets[:middle])
    return F.when(value >= buckets[middle][0], upper).otherwise(lower)
