"""Prefix filtering: an exact join on rare words that finds every candidate region where a text could match an item.

If a span of text contains t of an item's n words, it contains at least k of any n - t + k of them. The rarest
words are used as anchors, so few non-matching spans contain k. Rarity affects only performance, never the result.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bateia.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_offsets,
)
from bateia.llm.batches import Packed

_MIN_HITS = 4
_HITS_PER_BATCH = 1 << 18
_NUM_SLOTS = 1 << 20
_POSITION_BITS = 36


class Probe(NamedTuple):
    """A candidate filter: any match has at least `hits` occurrences of the distinct `anchors` in `stretch` words."""

    item: int
    anchors: np.ndarray
    hits: int
    stretch: int

    @classmethod
    def of(
        cls,
        item: int,
        words: np.ndarray,
        rarity: np.ndarray,
        window: int,
        min_overlap: int,
    ) -> "Probe":
        """Build a probe for `min_overlap` of any `window` consecutive words, within a span of twice the window."""
        min_hits = min(max(min_overlap // 4, _MIN_HITS), min_overlap)
        rarest_first = np.argsort(-rarity, kind="stable")
        window_ranks = sliding_window_view(
            np.argsort(rarest_first).astype(np.int32), window
        )
        anchor_ranks = np.unique(
            np.sort(window_ranks)[:, : window - min_overlap + min_hits]
        )
        return cls(
            item, np.unique(words[rarest_first[anchor_ranks]]), min_hits, 2 * window
        )


class AnchorIndex:
    """An index for searching a batch of texts with many probes at once."""

    def __init__(self, probes: Sequence[Probe]):
        anchors = np.concatenate(
            [np.empty(0, np.uint64), *(probe.anchors for probe in probes)]
        )
        self._vocabulary, self._entries = np.unique(anchors, return_inverse=True)
        self._offsets = lengths_to_offsets([len(probe.anchors) for probe in probes])
        probe_params = np.array(
            [(probe.item, probe.hits, probe.stretch) for probe in probes], np.int64
        )
        self._items, self._hits, self._stretches = probe_params.reshape(-1, 3).T
        self._is_taken = np.zeros(_NUM_SLOTS, bool)
        self._is_taken[_hash_to_slots(self._vocabulary)] = True

    def regions(self, words: Packed) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate word ranges as (row, item, start, end). Each match is contained in a range for its item."""
        positions = np.flatnonzero(self._is_taken.take(_hash_to_slots(words.data)))
        positions = positions[np.argsort(words.data[positions])]
        hashes = words.data[positions]
        starts, ends = (
            hashes.searchsorted(self._vocabulary, side)[self._entries]
            for side in ("left", "right")
        )
        counts = ends - starts
        hit_offsets = lengths_to_offsets(counts)[self._offsets]
        for lo, hi in pairwise(run_offsets(hit_offsets[1:] // _HITS_PER_BATCH)):
            chunk = slice(self._offsets[lo], self._offsets[hi])
            probe_ids = lo + offsets_to_row_ids(hit_offsets[lo : hi + 1])
            keys = np.sort(
                probe_ids << _POSITION_BITS
                | positions[concat_ranges(starts[chunk], counts[chunk])]
            )
            yield from self._crowded(keys, probe_ids, words.offsets)

    def _crowded(
        self, keys: np.ndarray, probe_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Return the ranges where a probe reaches its minimum hit count within one span, merging nearby ranges."""
        last_keys = np.append(keys, 1 << 62).take(
            np.arange(len(keys)) + self._hits[probe_ids] - 1, mode="clip"
        )
        candidates = np.flatnonzero(last_keys - keys < self._stretches[probe_ids])
        first_pos, last_pos = (
            hit_keys[candidates] % (1 << _POSITION_BITS)
            for hit_keys in (keys, last_keys)
        )
        probe_ids = probe_ids[candidates]
        row_ids = offsets.searchsorted(first_pos, "right") - 1
        span_lengths = self._stretches[probe_ids]
        row_starts = offsets[row_ids]
        is_start = np.ones(len(candidates), bool)
        is_start[1:] = (np.diff(keys[candidates]) > span_lengths[1:]) | (
            np.diff(row_ids) != 0
        )
        starts = np.maximum(last_pos - span_lengths + 1 - row_starts, 0)
        ends = first_pos + span_lengths - row_starts
        columns = (
            row_ids[is_start],
            self._items[probe_ids[is_start]],
            starts[is_start],
            ends[np.roll(is_start, -1)],
        )
        return zip(*(column.tolist() for column in columns))


def _hash_to_slots(words: np.ndarray) -> np.ndarray:
    return words.view(np.int64) & _NUM_SLOTS - 1
