"""Latent semantic analysis of passages, using a distributed randomised SVD of their TF-IDF vectors.

See Halko, Martinsson and Tropp, "Finding structure with randomness" (2011), including the Nyström step in
section 5.4. Texts are split into 16-word blocks, and each pair of adjacent blocks forms a passage. Words are
hashed to a fixed number of terms, so the basis size is independent of the corpus. Tasks exchange the basis
through a file in shared storage; it is never collected to the driver.
"""

import math
import string
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bateia.llm import blobs
from bateia.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_offsets,
)
from bateia.llm.bands import NUM_BANDS, reduce_by_band, fill_from_bands
from bateia.llm.batches import Packed, map_batches, slice_by_bytes
from bateia.llm.words import build_normalization_table, hash_words
from bateia.operators.tasks import map_partitions, iter_batch_rows
from bateia.storage import files
from bateia.storage.scratch import new_scratch_path

NUM_TERMS = 1 << 15
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

_PADDING = 0
_OVERSAMPLING = 8
_SKETCH_ENTRIES = 4
_BATCH_BYTES = 1 << 19
_ROWS_IN_CACHE = 1 << 10
_MIN_PASSAGES_PER_TASK = 25_000
_MAX_PASSAGES_PER_TASK = 4_000_000
_NORMALIZATION_TABLE = build_normalization_table(
    bytes(range(ord(" "))) + string.punctuation.encode()
)
_OTHER_SEPARATORS = r"[^\x00-\x7F\x{C0}-\x{FF}\pL\pN\pM]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

# Lazily returns a matrix with one IDF-weighted row per term. The callable is small enough to send to tasks.
Basis = Callable[[], np.ndarray]


def hash_normalized_words(texts: pa.Array) -> Packed:
    """Hash each text's words, ignoring case and punctuation. In scripts without spaces, each character is a word."""
    texts = pc.utf8_lower(texts)
    utf8_bytes = Packed.of(texts).data
    # Neither pattern can match ASCII or accented Latin letters, so most batches skip both replacements.
    if ((utf8_bytes >= 0xC2) & (utf8_bytes != 0xC3)).any():
        texts = pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    return hash_words(Packed.marked(texts), _NORMALIZATION_TABLE)


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs."""
    return np.maximum(word_hashes.astype(np.uint16) % NUM_TERMS, 1)


class Passages(NamedTuple):
    """Overlapping passages for a batch of texts.

    Passage i spans rows `first[i]` and `first[i] + 1` of `blocks`, starting at word `start[i]` of text `row[i]`.
    """

    blocks: np.ndarray
    first: np.ndarray
    row: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, words: Packed) -> "Passages":
        """Split texts into passages. Every text that has words produces at least one."""
        return cls.of_terms(_encode_padded_terms(words))

    @classmethod
    def of_terms(cls, column: pa.Array) -> "Passages":
        """Build passages from binary values, each containing the term IDs of consecutive blocks."""
        terms = Packed.of(column, "u2")
        block_offsets = terms.offsets // BLOCK_WORDS
        counts = np.maximum(np.diff(block_offsets) - 1, 0)
        first = concat_ranges(block_offsets[:-1], counts)
        row = offsets_to_row_ids(lengths_to_offsets(counts))
        return cls(
            terms.data.reshape(-1, BLOCK_WORDS),
            first,
            row,
            (first - block_offsets[row]) * BLOCK_WORDS,
        )

    def touching(self, row: int, word_start: int, word_end: int) -> slice:
        """Return the slice of passages in text `row` that overlap the range `[word_start, word_end)`."""
        first, end = self.row.searchsorted([row, row + 1])
        return slice(
            *first
            + self.start[first:end].searchsorted(
                [word_start - PASSAGE_WORDS + 1, word_end]
            )
        )

    def terms(self) -> pa.Array:
        """Encode each passage's term IDs as one binary value."""
        term_ids = np.hstack([self.blocks[self.first], self.blocks[self.first + 1]])
        return Packed(
            term_ids.ravel(), np.arange(len(term_ids) + 1) * PASSAGE_WORDS
        ).to_arrow()

    def embed(self, term_vectors: np.ndarray) -> np.ndarray:
        """Embed the passages as unit vectors in the latent space."""
        block_vectors = _sum_rows(term_vectors, self.blocks)
        vectors = block_vectors[self.first] + block_vectors[self.first + 1]
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[
            :, None
        ]
        return vectors

    def squared_lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage's TF-IDF vector."""
        squared_idf = idf * idf
        blocks = self.blocks.astype(np.int32)
        block_sums = squared_idf.take(blocks) @ np.ones(BLOCK_WORDS, squared_idf.dtype)
        terms = np.sort(np.hstack([blocks[self.first], blocks[self.first + 1]]))
        is_repeat = np.zeros(terms.shape, bool)
        np.equal(terms[:, 1:], terms[:, :-1], out=is_repeat[:, 1:])
        positions = np.flatnonzero(is_repeat)
        runs = run_offsets(positions - np.arange(len(positions)))
        positions = positions[runs[:-1]]
        repeats = np.diff(runs)
        repeat_correction = np.bincount(
            positions // PASSAGE_WORDS,
            repeats * (repeats + 1) * squared_idf[terms.take(positions)],
            len(terms),
        )
        return block_sums[self.first] + block_sums[self.first + 1] + repeat_correction


def _encode_padded_terms(words: Packed) -> pa.Array:
    """Encode each text's term IDs as one binary value, padded to whole blocks (at least two if it has any words)."""
    lengths = np.diff(words.offsets)
    offsets = (
        lengths_to_offsets(
            np.where(lengths > 0, np.maximum(-(-lengths // BLOCK_WORDS), 2), 0)
        )
        * BLOCK_WORDS
    )
    terms = np.full(offsets[-1], _PADDING, np.uint16)
    terms[concat_ranges(offsets[:-1], lengths)] = to_term_ids(words.data)
    return Packed(terms, offsets).to_arrow()


def extract_terms(texts_df: DataFrame) -> DataFrame:
    """Convert each `text` value to a row of binary `terms`, using two bytes per word."""
    return map_batches(
        texts_df,
        lambda batch: [_encode_padded_terms(hash_normalized_words(batch["text"]))],
        "terms binary",
    )


def compute_idf(terms_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's block-level IDF and the total passage count, given the output of `extract_terms`."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros(NUM_TERMS + 2, np.int64)
        for column in (
            batch["terms"][rows]
            for batch in batches
            for rows in slice_by_bytes(batch["terms"], _BATCH_BYTES)
        ):
            passages = Passages.of_terms(column)
            blocks = np.sort(passages.blocks.astype(np.int32))
            blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = _PADDING
            counts += np.append(
                np.bincount(blocks.ravel(), minlength=NUM_TERMS),
                [len(blocks), len(passages.first)],
            )
        yield counts.nonzero()[0], counts[counts > 0]

    totals = (
        map_partitions(terms_df, count_terms, "term int, blocks long")
        .groupBy("term")
        .sum("blocks")
        .toArrow()
    )
    counts = np.zeros(NUM_TERMS + 2)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    idf = np.log((counts[NUM_TERMS] + 2) / (counts[:NUM_TERMS] + 1), dtype=np.float32)
    idf[_PADDING] = 0
    return idf, int(counts[NUM_TERMS + 1])


def coalesce_by_passage_count(df: DataFrame, num_passages: int) -> DataFrame:
    """Coalesce partitions for `fit_term_vectors`, where each task emits a basis-sized matrix whatever its row count."""
    parallelism = min(
        num_passages // _MIN_PASSAGES_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.coalesce(
        max(parallelism, math.ceil(num_passages / _MAX_PASSAGES_PER_TASK))
    )


def fit_term_vectors(
    passages_df: DataFrame, idf: np.ndarray, rank: int, power_iterations: int = 1
) -> Basis:
    """Fit the top right singular vectors, scaled by IDF so that a passage's embedding is the sum of its term vectors.

    Each passage in a row's `terms` represents a TF-IDF vector with norm `weight`. The rows stay on the executors.
    """
    width = rank + _OVERSAMPLING
    basis = _next_basis(
        passages_df,
        idf,
        partial(_random_basis, idf, width),
        width,
        partial(_sketch, idf, width),
    )
    for iteration in range(1, power_iterations + 1):
        basis = _next_basis(
            passages_df,
            idf,
            basis,
            width,
            partial(_multiply_gram_matrix, idf, basis),
            iteration == power_iterations,
        )
    return partial(_leading_columns, basis, rank)


def _random_basis(idf: np.ndarray, width: int) -> np.ndarray:
    vectors = np.random.default_rng(0).standard_normal((NUM_TERMS, width), np.float32)
    return np.multiply(vectors, idf[:, None], out=vectors)


def _load_basis(path: str) -> np.ndarray:
    with blobs.open_seekable(path) as file:
        return np.frombuffer(file.read(), np.float32).reshape(NUM_TERMS, -1)


def _leading_columns(basis: Basis, rank: int) -> np.ndarray:
    return np.ascontiguousarray(basis()[:, -rank:])


def _sketch(
    idf: np.ndarray, width: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Compute A'S for a sparse random matrix S, deriving each passage's nonzero entries from a hash of its terms."""
    product = np.zeros((NUM_TERMS, width), np.float32)
    for passages, scales in _scaled_passages(idf, batches):
        terms = np.hstack(
            [passages.blocks[passages.first], passages.blocks[passages.first + 1]]
        )
        hashes = mix64(terms.view(np.uint64)).sum(axis=1)
        row_offsets = terms.astype(np.intp) * width
        for _ in range(_SKETCH_ENTRIES):
            hashes = mix64(hashes)
            positions = row_offsets + (hashes % width).astype(np.intp)[:, None]
            values = (np.sqrt(scales) * (hashes.view(np.int64) / 2.0**63)).astype(
                np.float32
            )
            np.add.at(product.ravel(), positions.ravel(), values.repeat(PASSAGE_WORDS))
    return np.multiply(product, idf[:, None], out=product)


def _multiply_gram_matrix(
    idf: np.ndarray, basis: Basis, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Compute A'AB. Blocks shared by adjacent passages are projected and accumulated only once."""
    vectors = basis()
    product = np.zeros_like(vectors)
    for passages, scales in _scaled_passages(idf, batches):
        block_vectors = _sum_rows(vectors, passages.blocks)
        # Row i corresponds to the passage ending at block i. Its factor is zero if there is no such passage.
        rows, factors = (
            np.zeros((len(block_vectors) + 1, num_cols), np.float32)
            for num_cols in (block_vectors.shape[1], 1)
        )
        np.add(block_vectors[:-1], block_vectors[1:], out=rows[1:-1])
        factors[passages.first + 1, 0] = scales
        rows *= factors
        _accumulate_term_vectors(
            product, passages.blocks, np.add(rows[:-1], rows[1:], out=block_vectors)
        )
    return np.multiply(product, idf[:, None], out=product)


def _next_basis(
    passages_df: DataFrame,
    idf: np.ndarray,
    basis: Basis,
    width: int,
    multiply: Callable,
    is_last: bool = False,
) -> Basis:
    """Sum the per-task products by term band into Y and orthonormalize it. Empty input keeps the current basis B.

    In the last iteration Y = A'AB, and the result holds the eigenvectors of Y (B'Y)^-1 Y', which approximates A'A
    without another pass over the data.
    """
    scratch_dir = new_scratch_path(passages_df.sparkSession)
    files.make_folder(passages_df.sparkSession, scratch_dir)

    def write_basis(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        vectors = np.zeros((NUM_TERMS, width), np.float32)
        path = f"{scratch_dir}/{blobs.task_attempt_filename('.f32')}"
        fill_from_bands(vectors, iter_batch_rows(batches))
        if is_last:
            _whiten(vectors, basis() / np.where(idf > 0, idf, np.inf)[:, None])
        _whiten(vectors, vectors)
        vectors *= idf[:, None]
        with blobs.create(path) as file:
            file.write(vectors.data)
        yield [[path]]

    bands_df = reduce_by_band(passages_df, multiply, np.sum, "f4")
    path_rows = map_partitions(
        bands_df.repartition(1), write_basis, "path string"
    ).collect()
    return partial(_load_basis, path_rows[0].path) if path_rows else basis


def _whiten(vectors: np.ndarray, reference: np.ndarray) -> None:
    """Whiten the columns in place, using an inverse square root of their inner products with `reference`.

    Directions with negligible eigenvalues are zeroed. If `reference` is `vectors`, the columns become the left
    singular vectors, in ascending order of singular value.
    """
    bands = np.split(vectors, NUM_BANDS)
    products = sum(
        band.T.astype(np.float64) @ ref_band
        for band, ref_band in zip(bands, np.split(reference, NUM_BANDS))
    )
    eigenvalues, eigenvectors = np.linalg.eigh((products + products.T) / 2)
    # Single-precision rounding errors are squared only when the vectors are multiplied by themselves.
    tolerance = abs(eigenvalues[-1]) * (1e-10 if reference is vectors else 1e-6)
    norms = np.sqrt(np.where(eigenvalues > tolerance, eigenvalues, np.inf))
    for band in bands:
        band[:] = band @ (eigenvectors / norms)


def _scaled_passages(
    idf: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[Passages, np.ndarray]]:
    """Yield passages in size-limited chunks, with the squared factors that scale their vectors to norm `weight`."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["terms"], _BATCH_BYTES)
    ):
        passages = Passages.of_terms(chunk["terms"])
        yield passages, chunk["weight"].to_numpy()[
            passages.row
        ] ** 2 / passages.squared_lengths(idf)


def _accumulate_term_vectors(
    totals: np.ndarray, blocks: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each block's vector to the total for each of its terms, batching terms with the same frequency."""
    order = np.argsort(blocks, axis=None, kind="stable")
    terms = blocks.take(order)
    rows = order // BLOCK_WORDS
    runs = run_offsets(terms)
    counts = np.diff(runs)
    for count in np.unique(counts).tolist():
        starts = runs[:-1][counts == count]
        for batch_starts in (
            starts[i : i + _ROWS_IN_CACHE]
            for i in range(0, len(starts), _ROWS_IN_CACHE)
        ):
            sums = totals.take(terms[batch_starts], axis=0)
            for offset in range(0, count, _ROWS_IN_CACHE):
                sums += _sum_rows(
                    vectors,
                    rows[
                        batch_starts[:, None]
                        + np.arange(offset, min(offset + _ROWS_IN_CACHE, count))
                    ],
                )
            totals[terms[batch_starts]] = sums


def _sum_rows(matrix: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Sum the matrix rows selected by each row of `indexes`, in chunks that fit in the CPU cache."""
    if indexes.shape[1] == 1:
        return matrix.take(indexes[:, 0], axis=0)
    sums = np.empty((len(indexes), matrix.shape[1]), np.float32)
    ones = np.ones(indexes.shape[1], np.float32)
    chunk_size = max(_ROWS_IN_CACHE // len(ones), 1)
    for start in range(0, len(indexes), chunk_size):
        gathered = matrix.take(indexes[start : start + chunk_size].T, axis=0)
        np.dot(
            ones,
            gathered.reshape(len(ones), -1),
            out=sums[start : start + chunk_size].reshape(-1),
        )
    return sums
