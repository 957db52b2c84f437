"""Compute shingle sets and tensored MinHash keys for batches of texts.

Standard LSH banding computes new minhashes for every hash table. Tensoring (Christiani, "Fast locality-sensitive
hashing frameworks for approximate near neighbor search", 2019) computes two collections of half keys and
builds a table from each pair, so 144 tables of 6 minhashes require 72 minhashes instead of 864.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from bateia.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)
from bateia.llm.batches import Packed
from bateia.llm.words import combine_hashes, build_normalization_table, hash_words

_NORMALIZATION_TABLE = build_normalization_table(b" \t\n\v\f\r")


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Packed:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = hash_words(Packed.marked(texts), _NORMALIZATION_TABLE)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that no shingle extends into the next one.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.data
    hashes = padded[: padded_offsets[-1]]
    for shift in range(1, shingle_size):
        hashes = combine_hashes(hashes, padded[shift : shift + len(hashes)])

    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    shingles = hashes[concat_ranges(padded_offsets[:-1], shingle_counts)].view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_positions = np.flatnonzero(is_first_occurrence[:-1])
    return Packed(shingles[unique_positions], unique_positions.searchsorted(offsets))


@dataclass(frozen=True)
class Tensoring:
    """Tensored LSH scheme with two collections of `half_keys` keys, each combining `hashes_per_half` minhashes."""

    half_keys: int
    hashes_per_half: int = 3

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Tensoring":
        """Return the smallest scheme whose false negative rate at the similarity threshold is at most `miss_rate`."""
        return next(
            scheme
            for scheme in map(cls, count(1))
            if 1 - scheme.recall(threshold) <= miss_rate
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one table."""
        return (1 - (1 - similarity**self.hashes_per_half) ** self.half_keys) ** 2

    def halves(self, shingle_sets: Packed) -> Packed:
        """Compute each set's half keys (none for an empty set). A key's lowest bit identifies its collection."""
        is_nonempty = np.diff(shingle_sets.offsets) > 0
        starts = shingle_sets.offsets[:-1][is_nonempty]
        values = shingle_sets.data.astype(np.uint32)
        seeds = mix64(
            np.arange(1, 1 + 2 * self.half_keys * self.hashes_per_half, dtype=np.uint64)
        )
        multipliers = (seeds.astype(np.uint32) | 1).reshape(-1, self.hashes_per_half)
        keys = np.empty((len(starts), len(multipliers)), np.int64)
        permuted = np.empty_like(values)
        for key_index, key_multipliers in enumerate(multipliers):
            key = np.full(len(starts), seeds[key_index])
            for multiplier in key_multipliers:
                key = combine_hashes(
                    key,
                    np.minimum.reduceat(
                        np.multiply(values, multiplier, out=permuted), starts
                    ),
                )
            keys[:, key_index] = key.view(np.int64) & ~1 | key_index & 1
        return Packed(keys.ravel(), lengths_to_offsets(is_nonempty * len(multipliers)))


def count_pairwise_intersections(shingle_sets: Packed) -> np.ndarray:
    """Compute the intersection size for each pair of different sets, as a matrix product over the shared shingles."""
    _, shingle_ids, frequency = np.unique(
        shingle_sets.data, return_inverse=True, return_counts=True
    )
    is_shared = frequency[shingle_ids] > 1
    rows = offsets_to_row_ids(shingle_sets.offsets)[is_shared]
    columns = (np.cumsum(frequency > 1) - 1)[shingle_ids[is_shared]]
    num_sets = len(shingle_sets.offsets) - 1
    chunk_size = 2048
    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
    for chunk in range(columns.max(initial=-1) // chunk_size + 1):
        incidence = np.zeros((num_sets, chunk_size), np.float32)
        in_chunk = columns // chunk_size == chunk
        incidence[rows[in_chunk], columns[in_chunk] % chunk_size] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes
