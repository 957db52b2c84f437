"""Storage for a tokenized corpus in seekable Zstandard files, with random access to individual documents.

data/     the shards: little-endian ids in ascending order of `doc_id`, two or four bytes each
index/    Parquet: each document's shard, offset and length
shards/   Parquet: each shard's start offset in the corpus; written last, so it marks completion
"""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bateia.llm import blobs
from bateia.llm.arrays import lengths_to_offsets, run_offsets
from bateia.llm.batches import BATCH_BYTES, Packed, select_id_and_text, slice_by_bytes
from bateia.llm.seekable import SeekableReader, SeekableWriter
from bateia.llm.tokens import ID_TYPE, encoder
from bateia.operators.joins import attach_lookup, drop_orphans
from bateia.operators.tasks import map_partitions
from bateia.storage import files

_INDEX_SCHEMA = "doc_id long, shard string, offset long, n_tokens long"
_SHARDS_SCHEMA = "shard string, first long, id_bytes int"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    frame_tokens: int = 32_768,
) -> None:
    """Tokenize all documents and write them to a new folder, one shard per shuffle partition.

    Every row is written; null or empty text encodes to just `end_id`. Null ids sort last, and duplicate
    ids are ordered by text hash. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values())
        < 1 << 16
        else 4
    )
    files.make_folder(spark, f"{folder}/data")
    data_folder = files.qualify_path(spark, f"{folder}/data")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        chunks = (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = blobs.task_attempt_filename(".zst")
        tokens_written = 0
        with blobs.create(f"{data_folder}/{shard}") as file:
            writer = SeekableWriter(file, frame_tokens * id_bytes)
            for chunk in chain([first_chunk], chunks):
                ids = Packed.of(
                    encoder(tokenizer_file, end_id).encode(chunk["text"]), ID_TYPE
                )
                writer.write(ids.data.astype(f"<u{id_bytes}").tobytes())
                yield chunk["doc_id"], [shard] * len(
                    chunk
                ), tokens_written + ids.offsets[:-1], np.diff(ids.offsets)
                tokens_written += len(ids.data)
            writer.finish()

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_partitions(sorted_docs, write_shard, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )

    shard_size = F.sum("n_tokens")
    shard_start = F.sum(shard_size).over(Window.orderBy("shard")) - shard_size
    shards = (
        _read(spark, folder, "index", _INDEX_SCHEMA)
        .groupBy("shard")
        .agg(shard_start.alias("first"))
    )
    shards.withColumn("id_bytes", F.lit(id_bytes)).write.parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read each document's `doc_id`, corpus offset `start`, `n_tokens` and `ids` (32-bit little-endian).

    If `doc_ids` is given, filter by its `doc_id` column and read only the frames containing those documents.
    Unknown ids are ignored. A corrupt frame fails the job.
    """
    index = _read(spark, folder, "index", _INDEX_SCHEMA)
    index = index if doc_ids is None else drop_orphans(index, doc_ids, "doc_id")
    locations = attach_lookup(
        index, _read(spark, folder, "shards", _SHARDS_SCHEMA), "shard"
    )
    data_folder = files.qualify_path(spark, f"{folder}/data")

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for start, end in pairwise(run_offsets(batch["first"].to_numpy())):
                with blobs.open_seekable(
                    f"{data_folder}/{batch['shard'][start]}"
                ) as file:
                    yield from _read_shard(SeekableReader(file), batch[start:end])

    # Index rows are tiny relative to the reads they trigger, so Spark must not coalesce their partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = locations.repartitionByRange(
        num_partitions, "first", "offset"
    ).sortWithinPartitions("first", "offset")
    return map_partitions(
        ordered, read_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(files.escape_glob(f"{folder}/{table}"))


def _read_shard(
    reader: SeekableReader, locations: pa.RecordBatch
) -> Iterator[Sequence]:
    shard_start = locations["first"][0].as_py()
    id_bytes = locations["id_bytes"][0].as_py()
    offsets = locations["offset"].to_numpy()
    lengths = locations["n_tokens"].to_numpy()
    for start, end in pairwise(run_offsets(lengths.cumsum() * id_bytes // BATCH_BYTES)):
        rows = slice(start, end)
        buffer = b"".join(
            map(reader.read, offsets[rows] * id_bytes, lengths[rows] * id_bytes)
        )
        ids = Packed(
            np.frombuffer(buffer, f"<u{id_bytes}").astype(ID_TYPE),
            lengths_to_offsets(lengths[rows]),
        )
        yield locations["doc_id"][rows], shard_start + offsets[rows], lengths[
            rows
        ], ids.to_arrow()
