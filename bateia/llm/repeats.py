"""Exact substring deduplication with suffix arrays: remove all but the first occurrence of long repeated strings.

A corpus-wide suffix array does not fit on one machine, so the work is partitioned without losing matches.
A window is a substring of `min_bytes` bytes, keyed by its minimizer: the smallest hash among its anchors
(fixed-length substrings). Identical windows have the same key. Adjacent windows with the same key form a
segment, and the distinct segments of a key share one suffix array, in which identical windows are adjacent.

A hot key, such as that of a passage in millions of documents, is never sent to a single task. Its segments are
deduplicated to their first occurrences, which are re-keyed by longer anchors and finally by whole windows.
Hashes are used only to partition segments; string equality is always checked on the bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.llm.arrays import lengths_to_offsets, offsets_to_row_ids, run_offsets
from bateia.llm.batches import Packed, select_id_and_text, map_batches, map_groups
from bateia.llm.minimizers import segment_by_minimizer
from bateia.llm.stages import stage
from bateia.llm.suffix_array import build_suffix_arrays
from bateia.operators.joins import attach_lookup, splittable_join
from bateia.operators.shape import aggregate, project, union_all
from bateia.storage.scratch import keeping_only_last

_DOCUMENT_KEY = ["rank", "version"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_SEGMENT_SCHEMA = "rank long, version int, start int, key long, weight int"
_GROUP_BATCH_BYTES = 12 << 20
_SORT_BATCH_BYTES = 3 << 19


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, max_segments: int = 24
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `removed` UTF-8 byte ranges (`start`, `end`) and `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs earlier, in the same text or
    in one with a smaller id. Matches do not span documents, and a removal may split a multi-byte character. Keys
    with more than `max_segments` segments are treated as hot keys; this threshold does not affect the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id are ordered by a hash of their
    text; identical rows count as one document and get the same result. Other columns are ignored.
    """
    texts = select_id_and_text(documents).withColumns(
        {"rank": F.coalesce("doc_id", F.lit(2**63 - 1)), "version": F.hash("text")}
    )
    with keeping_only_last(documents.sparkSession):
        spans = union_all(
            _find_repeated_spans(texts.drop("doc_id"), min_bytes, max_segments)
        )
        spans_by_doc = stage(
            aggregate(
                spans, _DOCUMENT_KEY, spans=F.collect_set(F.struct("start", "end"))
            )
        )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        attach_lookup(texts, spans_by_doc, _DOCUMENT_KEY), _remove_spans, schema
    )


def _find_repeated_spans(
    texts: DataFrame, width: int, max_segments: int
) -> Iterator[DataFrame]:
    first_anchor, *longer_anchors = -(-width // 3), width - width // 8, width
    locations = map_batches(
        texts,
        partial(_locate_segments, width, first_anchor),
        f"{_SEGMENT_SCHEMA}, length int",
    )
    location = F.struct("start", "length", "key", "weight", "crowded")
    candidates = stage(
        aggregate(
            _filter_shared_segments(locations, max_segments),
            _DOCUMENT_KEY,
            places=F.collect_set(location),
        )
    )
    candidate_texts = splittable_join(texts, candidates, _DOCUMENT_KEY, "inner")
    segments = stage(
        map_batches(
            candidate_texts,
            _fetch_segments,
            f"{_SEGMENT_SCHEMA}, crowded boolean, text binary",
        )
    )

    suffix_array_inputs = []
    for anchor in (*longer_anchors, None):
        suffix_array_inputs.append(segments.filter("NOT crowded").drop("crowded"))
        hot_segments = segments.filter("crowded")
        if hot_segments.isEmpty():
            break
        deduplicated = stage(
            aggregate(
                hot_segments,
                ["key", "text"],
                first=F.min(F.struct(*_POSITION_KEY)),
                heaviest=F.max("weight"),
            )
        )
        duplicates = attach_lookup(hot_segments, deduplicated, ["key", "text"]).filter(
            F.struct(*_POSITION_KEY) > F.col("first")
        )
        yield stage(
            project(duplicates, *_POSITION_KEY, end=F.col("start") + F.length("text"))
        )
        deduplicated = project(
            deduplicated, "first.*", "key", "text", weight="heaviest"
        )
        if anchor is None:
            suffix_array_inputs.append(deduplicated)
        else:
            resegmented = map_batches(
                deduplicated,
                partial(_resegment, width, anchor),
                f"{_SEGMENT_SCHEMA}, text binary",
            )
            segments = stage(_filter_shared_segments(resegmented, max_segments))
    schema = "rank long, version int, start int, end int"
    yield map_groups(
        union_all(suffix_array_inputs),
        "key",
        partial(_find_duplicate_spans, width),
        schema,
        "text",
        _GROUP_BATCH_BYTES,
    )


def _filter_shared_segments(segments: DataFrame, max_segments: int) -> DataFrame:
    """Keep segments whose key occurs more than once, flagging hot keys in the `crowded` column."""
    key_weights = aggregate(segments, ["key"], total=F.sum("weight")).filter(
        "total > 1"
    )
    shared_keys = stage(
        project(key_weights, "key", crowded=F.col("total") > max_segments)
    )
    return splittable_join(segments, shared_keys, "key", "inner")


def _take_document_keys(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    return [batch[name].take(rows) for name in _DOCUMENT_KEY]


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )


def _locate_segments(width: int, anchor: int, batch: pa.RecordBatch) -> Sequence:
    segments = segment_by_minimizer(Packed.of(batch["text"]), width, anchor)
    return (
        *_take_document_keys(batch, segments.row),
        segments.start,
        segments.key,
        segments.weight,
        segments.length,
    )


def _fetch_segments(batch: pa.RecordBatch) -> Sequence:
    texts = Packed.of(batch["text"])
    rows = batch["places"].value_parent_indices().to_numpy()
    start, length, key, weight, is_hot_key = batch["places"].flatten().flatten()
    substrings = _extract_substrings(
        texts.data, texts.offsets[rows] + start.to_numpy(), length.to_numpy()
    )
    return *_take_document_keys(batch, rows), start, key, weight, is_hot_key, substrings


def _resegment(width: int, anchor: int, batch: pa.RecordBatch) -> Sequence:
    texts = Packed.of(batch["text"])
    segments = segment_by_minimizer(texts, width, anchor)
    substrings = _extract_substrings(
        texts.data, texts.offsets[segments.row] + segments.start, segments.length
    )
    return (
        *_take_document_keys(batch, segments.row),
        batch["start"].to_numpy()[segments.row] + segments.start,
        segments.key,
        segments.weight,
        substrings,
    )


def _find_duplicate_spans(width: int, batch: pa.RecordBatch) -> Sequence:
    """Find spans that occur earlier under the same key. Only a segment's first occurrence is suffix-sorted."""
    key, weight, *position_cols = (
        batch[name].to_numpy() for name in ("key", "weight", *_POSITION_KEY)
    )
    dedup_key = (
        offsets_to_row_ids(run_offsets(key)) * len(batch)
        + batch["text"].dictionary_encode().indices.to_numpy()
    )
    order = np.lexsort([*position_cols[::-1], dedup_key])
    group_offsets = run_offsets(dedup_key[order])
    first_rows = order[group_offsets[:-1]]
    duplicate_rows = order[
        np.any(
            [
                col[order] != col[first_rows].repeat(np.diff(group_offsets))
                for col in position_cols
            ],
            axis=0,
        )
    ]
    spans = [
        (
            duplicate_rows,
            np.zeros_like(duplicate_rows),
            np.diff(Packed.of(batch["text"]).offsets)[duplicate_rows],
        )
    ]

    key_offsets = run_offsets(key[first_rows])
    candidate_rows = first_rows[
        np.add.reduceat(weight[first_rows], key_offsets[:-1]).repeat(
            np.diff(key_offsets)
        )
        > 1
    ]
    for chunk in _slice_at_key_boundaries(batch.take(candidate_rows)):
        rows, *ends = _find_duplicate_windows(width, batch.take(candidate_rows[chunk]))
        spans.append((candidate_rows[chunk][rows], *ends))
    rows, starts, ends = map(np.concatenate, zip(*spans))
    return (
        *_take_document_keys(batch, rows),
        position_cols[-1][rows] + starts,
        position_cols[-1][rows] + ends,
    )


def _slice_at_key_boundaries(batch: pa.RecordBatch) -> Iterator[slice]:
    key_offsets = run_offsets(batch["key"].to_numpy())
    split_points = key_offsets[
        run_offsets(
            Packed.of(batch["text"]).offsets[key_offsets[1:]] // _SORT_BATCH_BYTES
        )
    ]
    return (slice(*bounds) for bounds in pairwise(split_points))


def _find_duplicate_windows(
    width: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the row and row-relative start and end of each run of windows that occur earlier under the same key."""
    segments = Packed.of(batch["text"])
    segment_ids = offsets_to_row_ids(segments.offsets)
    suffixes = build_suffix_arrays(
        segments.data, segments.offsets[run_offsets(batch["key"].to_numpy())]
    )
    suffixes = suffixes[suffixes + width <= segments.offsets[1:][segment_ids[suffixes]]]
    windows = (
        sliding_window_view(segments.data, width)[suffixes].view(f"S{width}").ravel()
    )
    group_offsets = run_offsets(windows)

    rank, version, start = (batch[name].to_numpy() for name in _POSITION_KEY)
    doc_idx = np.unique(np.column_stack([rank, version]), axis=0, return_inverse=True)[
        1
    ].ravel()
    offset_delta = start - segments.offsets[:-1]
    positions = ((doc_idx << 32) + offset_delta)[segment_ids[suffixes]] + suffixes
    duplicates = np.sort(
        suffixes[
            positions
            > np.minimum.reduceat(positions, group_offsets[:-1]).repeat(
                np.diff(group_offsets)
            )
        ]
    )

    run_bounds = run_offsets(
        duplicates - np.arange(len(duplicates)) + segment_ids[duplicates]
    )
    first_windows = duplicates[run_bounds[:-1]]
    last_windows = duplicates[run_bounds[1:] - 1]
    rows = segment_ids[first_windows]
    return (
        rows,
        first_windows - segments.offsets[rows],
        last_windows + width - segments.offsets[rows],
    )


def _remove_spans(batch: pa.RecordBatch) -> Sequence:
    """Merge each text's overlapping or adjacent spans and concatenate the bytes outside them."""
    texts = batch["text"].cast(pa.binary()).to_pylist()
    removed_spans = []
    deduplicated_texts = []
    span_offsets = lengths_to_offsets(
        batch["spans"].value_lengths().fill_null(0).to_numpy()
    ).tolist()
    spans = list(
        zip(
            *(field.to_numpy().tolist() for field in batch["spans"].flatten().flatten())
        )
    )
    for text, low, high in zip(texts, span_offsets, span_offsets[1:]):
        bounds = []
        for start, end in sorted(spans[low:high]):
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        removed_spans.append(list(zip(bounds[::2], bounds[1::2])))
        deduplicated_texts.append(
            b"".join(
                text[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
            )
        )
    return batch["doc_id"], list(map(len, texts)), removed_spans, deduplicated_texts
