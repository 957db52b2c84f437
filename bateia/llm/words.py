"""Vectorized word tokenization and hashing for batches of texts."""

import numpy as np
from xxhash import xxh3_64_intdigest

from bateia.llm.arrays import mix64
from bateia.llm.batches import END_MARK, Packed

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, vectorized across spans in eight-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(
        (chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                chunks[starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def build_normalization_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps separators and `END_MARK` to spaces."""
    return bytes(
        ord(" ") if byte in separators or byte == END_MARK else byte
        for byte in range(256)
    ).lower()


def hash_words(texts: Packed, table: bytes) -> Packed:
    """Normalize each text, split it on spaces and hash the words.

    Texts must end with `END_MARK`. Use `build_normalization_table` to create `table`.
    """
    data = texts.translated(table)
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return Packed(
        hash_spans(data, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def combine_hashes(
    prefix_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each n-gram hash with the hash of the next word."""
    return mix64(prefix_hashes * _HASH_MULTIPLIER + next_word_hashes)
