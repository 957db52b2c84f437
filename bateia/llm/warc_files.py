"""Read and write standard WARC files for archive ingestion and export to other tools."""

import gzip
import io
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from bateia.llm import blobs
from bateia.llm.batches import BATCH_BYTES
from bateia.operators.tasks import map_partitions
from bateia.storage import files

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")


def write_warc_files(records: DataFrame, output_dir: str) -> DataFrame:
    """Write the `record` column to one `.warc.gz` file per partition, with one gzip member per record.

    Returns the `path` of each file. The paths are also saved as Parquet in the `manifest` subdirectory.
    """
    spark = records.sparkSession
    files.make_folder(spark, output_dir)
    output_uri = files.qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        contents = (
            record.as_py()
            for batch in batches
            for record in batch["record"].drop_null()
        )
        if (first := next(contents, None)) is not None:
            path = f"{output_uri}/{blobs.task_attempt_filename('.warc.gz')}"
            with blobs.create(path) as file:
                for content in chain([first], contents):
                    file.write(gzip.compress(content, compresslevel=6, mtime=0))
            yield [[path]]

    map_partitions(
        records.select("record"), write_partition, "path string"
    ).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(files.escape_glob(f"{output_dir}/manifest"))


def read_warc_files(paths: DataFrame) -> DataFrame:
    """Read each `record` from the uncompressed or `.gz` WARC files listed in the `path` column.

    Paths must include a URI scheme. A malformed file fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        buffer, buffered_bytes = [], 0
        for path in (
            path.as_py() for batch in batches for path in batch["path"].drop_null()
        ):
            with blobs.open_seekable(path) as file:
                stream = (
                    gzip.GzipFile(fileobj=file)
                    if path.endswith(".gz")
                    else io.BufferedReader(file)
                )
                for record in _iter_records(stream, path):
                    buffer.append(record)
                    buffered_bytes += len(record)
                    if buffered_bytes >= BATCH_BYTES:
                        yield [buffer]
                        buffer, buffered_bytes = [], 0
        yield [buffer]

    num_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_partitions(
        paths.select("path").repartition(num_partitions, "path"),
        read_partition,
        "record binary",
    )


def _iter_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(_BLANK_LINE)
            and (line := stream.readline())
        ):
            header += line
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError(f"{path} holds a record without a WARC header")
        block_size = int(length_match[1]) + len(_BLANK_LINE)
        block = stream.read(block_size)
        if len(block) < block_size or not block.endswith(_BLANK_LINE):
            raise ValueError(
                f"{path} holds a record that is not as long as its header says"
            )
        yield header + block
