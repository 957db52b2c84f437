"""Helpers for running this library's Python code on Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from threading import Lock
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from bateia.storage import files
from bateia.storage.scratch import new_scratch_path

_DISTRIBUTION_LOCK = Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields plain lists of columns, which are cast to the schema's types."""
    _distribute_package()
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    _to_arrow_array(*pair)
                    for pair in zip(columns, fields.types, strict=True)
                ],
                fields,
            )

    return df.mapInArrow(compute, schema)


def map_column(
    column: Column, func: Callable[[pa.Array], Iterable[Sequence]], result_type: str
) -> Column:
    """Apply `func` to a column as an Arrow UDF. It takes a batch of values and yields the results in chunks."""
    _distribute_package()
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def compute(values: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [_to_arrow_array(chunk, arrow_type) for chunk in func(values)], arrow_type
        ).combine_chunks()

    return F.arrow_udf(compute, result_type)(column)


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Iterate over the rows of the record batches as tuples."""
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a path from `files.qualify_path` to an Arrow filesystem and the path within it."""
    folder, _, name = path.rpartition("/")
    filesystem, base_path = _resolve_arrow_folder(folder)
    return filesystem, f"{base_path.rstrip('/')}/{name}"


@cache
def _resolve_arrow_folder(folder: str) -> tuple[FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe=':/@')}/"
    )


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _distribute_package() -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    with _DISTRIBUTION_LOCK:
        _distribute_package_once(SparkSession.active().sparkContext.applicationId)


@cache
def _distribute_package_once(application: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark)}-{application}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.locate(spark, path)[1].toUri().toString())
