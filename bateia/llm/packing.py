"""Pack documents into training sequences, splitting only those longer than one sequence.

Spark computes a histogram of piece lengths, `packing_plan` builds sequence layouts from it, and each piece
is assigned a slot by its rank among pieces of the same length. The packing is therefore global, even though
only one count per length is collected to the driver.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bateia.llm.arrays import lengths_to_offsets, offsets_to_row_ids, concat_ranges
from bateia.llm.batches import Packed, select_id_and_text, map_batches
from bateia.llm.packing_plan import Run, plan_packing
from bateia.llm.tokens import ID_TYPE, encoder
from bateia.operators.shape import aggregate, project
from bateia.storage.scratch import materialize

CAPACITY = 2048

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
    "copies",
)


def split_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize and split documents into rows of `doc_id`, `piece`, `start`, `length` and `ids` (32-bit little-endian).

    Each document's token ids end with `eos_id`, so a null or empty text yields one single-token piece. When a
    document is split, only its first piece can be shorter than `capacity`. Duplicate rows and null document
    ids are processed like any other row. Other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Sequence:
        token_ids = Packed.of(
            encoder(tokenizer_file, eos_id).encode(batch["text"]), ID_TYPE
        )
        piece_counts = -(-np.diff(token_ids.offsets) // capacity)
        rows = offsets_to_row_ids(lengths_to_offsets(piece_counts))
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        bounds = np.concatenate(
            [
                [0],
                token_ids.offsets[rows + 1]
                - (piece_counts[rows] - 1 - piece_idx) * capacity,
            ]
        )
        starts = bounds[:-1] - token_ids.offsets[rows]
        return (
            batch["doc_id"].take(rows),
            piece_idx,
            starts,
            np.diff(bounds),
            Packed(token_ids.data, bounds).to_arrow(),
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_id_and_text(documents), split_batch, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    groups: int = 1024,
    small_share: float = 1 / 3,
) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset`, with no gaps between pieces.

    Lengths above `small_share * capacity` are rounded up within `groups` groups, which adds at most about
    one sequence per `groups` sequences. Existing `sequence_id` and `offset` columns are overwritten; others are
    preserved. Duplicate rows each get a slot. Raises ValueError if a length is null or not in `[1, capacity]`.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram, capacity, groups, small_share))
    )

    ranked = _rank_within_length(pieces)
    # Safe to broadcast: each length splits at most three runs, so the capacity bounds the number of slots.
    assigned = ranked.join(
        F.broadcast(slots),
        F.expr("length = slot_length AND rank BETWEEN first_rank AND last_rank"),
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, plus `doc_ids` and `offsets` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add each `row`'s `rank` within its `length`. Salting avoids skew from the many full-length pieces."""
    num_salts = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salts))
    salted_key = ["length", "salt"]
    row_count = F.count("*")
    salted = project(pieces, "length", "doc_id", "piece", salt=salt, row=F.struct("*"))
    rank_offsets = aggregate(
        salted,
        salted_key,
        earlier=F.sum(row_count).over(Window.partitionBy("length").orderBy("salt"))
        - row_count,
    )
    local_ranks = salted.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*salted_key).orderBy("doc_id", "piece")),
    )
    return local_ranks.join(rank_offsets, salted_key).withColumn(
        "rank", F.col("earlier") + F.col("rank")
    )


def _build_slot_table(runs: list[Run]) -> pa.Table:
    """Build a table mapping each layout entry of each run to the 1-based rank range of the pieces that fill it."""
    rows, last_ranks, sequence_id = [], Counter(), 0
    for run in runs:
        offset = 0
        for length, copies in run.layout:
            first_rank = last_ranks[length] + 1
            last_ranks[length] += run.count * copies
            rows.append(
                (length, first_rank, last_ranks[length], sequence_id, offset, copies)
            )
            offset += length * copies
        sequence_id += run.count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
