"""Helpers for running NumPy code on the executors over size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.functions.columns import ColumnOrName, as_column
from bateia.llm.arrays import run_offsets
from bateia.operators.tasks import map_column, map_partitions

BATCH_BYTES = 2 << 20

# This byte never occurs in valid UTF-8, so it is a safe terminator for each text in a batch.
END_MARK = 0xFF


class Packed(NamedTuple):
    """A string, binary or list column in one flat buffer; value i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype: str = "u1") -> "Packed":
        """Create a view of a column, which must not contain nulls. Strings and bytes are reinterpreted as `dtype`."""
        if pa.types.is_list(column.type):
            offsets = column.offsets.to_numpy().astype(np.int64)
            return cls(column.flatten().to_numpy(), offsets - offsets[0])
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(data, (offsets - offsets[0]) // data.itemsize)

    @classmethod
    def marked(cls, texts: pa.Array) -> "Packed":
        """Pack the texts as bytes, terminating each with `END_MARK`."""
        empty, terminator = (
            pa.scalar(value, pa.large_binary()) for value in (b"", bytes([END_MARK]))
        )
        return cls.of(
            pc.binary_join_element_wise(
                texts.cast(pa.large_binary()), empty, terminator
            )
        )

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def to_arrow(self) -> pa.Array:
        """Return an Arrow binary array that shares this buffer."""
        offsets = self.offsets.astype(np.int64) * self.data.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Return an Arrow array of numeric lists."""
        return pa.LargeListArray.from_arrays(self.offsets, self.data)


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty("text").alias("text"),
    )


def slice_by_bytes(column: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return row slices of at most `max_bytes` of column data, not counting each slice's first value."""
    values = Packed.of(column)
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(values.offsets[1:] * values.data.itemsize // max_bytes)
        )
    )


def apply_text_udf(
    text: ColumnOrName,
    func: Callable[[pa.Array], Sequence],
    result_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Compute a column with `func`, which maps a batch of texts to one value each. Nulls are treated as empty."""

    def process_batch(texts: pa.Array) -> Iterator[Sequence]:
        return (func(texts[chunk]) for chunk in slice_by_bytes(texts, max_bytes))

    return map_column(text_or_empty(text), process_batch, result_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to size-limited record batches. Each call must return a list of output columns."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in slice_by_bytes(batch[sized_by], max_bytes)
        )

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like `map_batches`, but each batch is sorted by a numeric key and contains only complete groups.

    The caller must limit group sizes. Each call receives many groups, avoiding per-group overhead for small ones.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pending = []
        for batch in batches:
            for chunk in slice_by_bytes(batch[sized_by], max_bytes):
                combined = pa.concat_batches([*pending, batch[chunk]])
                last_group_start = run_offsets(combined[key].to_numpy())[-2]
                pending = [combined[last_group_start:]]
                if last_group_start:
                    yield func(combined[:last_group_start])
        yield from map(func, pending)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )
