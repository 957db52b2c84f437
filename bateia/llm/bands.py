"""Reduce fixed-size, per-partition arrays on the executors, one band (contiguous slice) at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bateia.llm.arrays import run_offsets
from bateia.llm.batches import Packed, map_groups
from bateia.operators.tasks import map_partitions

NUM_BANDS = 128

_SCHEMA = "band int, values binary"


def reduce_by_band(
    df: DataFrame,
    map_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
    reduce_func: Callable,
    dtype: str,
) -> DataFrame:
    """Reduce the per-partition arrays with `reduce_func`, such as `np.sum`, into one row of `values` per `band`.

    `map_func` may return None to skip a partition. The result does not depend on the arrays' arrival order.
    """

    def split_into_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        if (array := map_func(batches)) is not None:
            for band, values in enumerate(np.array_split(array, NUM_BANDS)):
                yield [band], [values.astype(dtype).tobytes()]

    def reduce_bands(batch: pa.RecordBatch) -> Sequence:
        values = Packed.of(batch["values"], dtype)
        bounds = run_offsets(batch["band"].to_numpy())
        groups = map(
            np.split,
            np.split(values.data, values.offsets[bounds[1:-1]]),
            np.diff(bounds),
        )
        return batch["band"].take(bounds[:-1]), [
            reduce_func(np.sort(group, axis=0), axis=0).tobytes() for group in groups
        ]

    return map_groups(
        map_partitions(df, split_into_bands, _SCHEMA),
        "band",
        reduce_bands,
        _SCHEMA,
        sized_by="values",
    )


def fill_from_bands(array: np.ndarray, bands: Iterable[tuple[int, bytes]]) -> None:
    """Fill `array` in place from `reduce_by_band` rows. Its shape and dtype must match the per-partition arrays."""
    band_views = np.array_split(array, NUM_BANDS)
    for band, values in bands:
        band_views[band][:] = np.frombuffer(values, array.dtype).reshape(
            band_views[band].shape
        )
