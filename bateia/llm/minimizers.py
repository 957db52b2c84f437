"""Minimizer-based text segmentation. Identical windows land in segments with the same key, regardless of position."""

from typing import NamedTuple

import numpy as np

from bateia.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_offsets,
)
from bateia.llm.batches import Packed

# Small enough for all temporary arrays to fit in the CPU cache.
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Byte ranges `[start, start + length)` of text `row`. `weight` exceeds 1 if the minimizer repeats in the range."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    key: np.ndarray
    weight: np.ndarray


def segment_by_minimizer(texts: Packed, width: int, anchor: int) -> Segments:
    """Key each `width`-byte window by its `anchor`-byte minimizer and merge adjacent windows with the same key.

    Every window belongs to exactly one segment. A segment of weight 1 contains no duplicate windows.
    """
    change_points, keys = _find_minimizers(texts.data, width, anchor)
    window_counts = np.maximum(np.diff(texts.offsets) - width + 1, 0)
    window_limits = texts.offsets[:-1] + window_counts
    bounds = np.sort(
        np.concatenate(
            [change_points[run_offsets(keys)[:-1]], texts.offsets, window_limits]
        )
    )
    bounds = bounds[run_offsets(bounds)[:-1]]
    rows = texts.offsets.searchsorted(bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < window_limits[rows]
    rows, starts, ends = rows[is_valid], bounds[:-1][is_valid], bounds[1:][is_valid]

    # Periodic text has the same key throughout, so split long runs to bound the segment length.
    max_windows = 4 * (width - anchor + 1)
    split_counts = -(-(ends - starts) // max_windows)
    run_ids = offsets_to_row_ids(lengths_to_offsets(split_counts))
    rows, starts = (
        rows[run_ids],
        starts[run_ids]
        + concat_ranges(np.zeros_like(split_counts), split_counts) * max_windows,
    )
    last_windows = np.minimum(starts + max_windows, ends[run_ids]) - 1
    first_idx, last_idx = (
        change_points.searchsorted(windows, "right") - 1
        for windows in (starts, last_windows)
    )
    weights = np.where(first_idx == last_idx, 1, 2)
    return Segments(
        rows,
        starts - texts.offsets[rows],
        last_windows - starts + width,
        keys[first_idx].view(np.int64),
        weights,
    )


def _find_minimizers(
    data: np.ndarray, width: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost minimizer changes, and the hash of each new minimizer."""
    windows = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - width + 1, _STRIDE):
        hashes = _rolling_hashes(
            data[chunk_start : chunk_start + _STRIDE + width - 1], anchor
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, width - anchor + 1 - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        change_points = run_offsets(minima)[:-1]
        min_positions = (minima[change_points] & _POSITION_MASK).astype(np.int64)
        windows.append(change_points + chunk_start)
        positions.append(min_positions + chunk_start)
        keys.append(mix64(hashes[min_positions]))
    run_starts = run_offsets(np.concatenate(positions))[:-1]
    return np.concatenate(windows)[run_starts], np.concatenate(keys)[run_starts]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeated doubling, starting from substrings of up to eight bytes."""
    span = min(length, 8)
    uint64_view = np.ndarray(
        len(data) - span + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(uint64_view & np.uint64((1 << 8 * span) - 1))
    while step := min(span, length - span):
        left = hashes[:-step]
        hashes = (left ^ left >> np.uint64(29)) * _HASH_MULTIPLIER + hashes[step:]
        span = span + step
    return hashes
