"""Text tokenization with any tokenizer file supported by the `tokenizers` library.

Byte-level BPE never merges across word boundaries, so its input is split there and each distinct
chunk is encoded once. This gives the same ids as encoding the whole text, several times faster.
"""

import json
import os
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from bateia.functions.columns import ColumnOrName
from bateia.llm.batches import END_MARK, Packed, apply_text_udf

ID_TYPE = "<u4"
ID_BYTES = 4

_CHUNKS_PER_BATCH = 1_000
_MAX_CACHED_CHUNKS = 170_000
_MAX_CACHED_CHUNK_BYTES = 32

# Each rule allows a split where a byte from its first set is followed by a byte from its second.
_SPLIT_RULES = (
    (bytes(range(0x21, 0x7F)), b" \n"),
    (string.ascii_letters.encode(), b".,;:!?"),
    (bytes([END_MARK]), bytes(range(256))),
    (bytes(range(256)), bytes([END_MARK])),
)
_BEFORE_CUT, _AFTER_CUT = (
    bytes(
        sum(
            1 << rule_index
            for rule_index, byte_set in enumerate(side)
            if byte in byte_set
        )
        for byte in range(256)
    )
    for side in zip(*_SPLIT_RULES)
)
_ACCENTED_LETTER_LEAD = 0xC3


def default_tokenizer() -> str:
    """Return the path of the default byte-level BPE tokenizer file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(text: ColumnOrName, tokenizer_file: str, end_id: int = 0) -> Column:
    """Return the text's token ids followed by `end_id`, as little-endian 32-bit integers in one binary value.

    Null or empty text encodes to just `end_id`. The `tokenizer_file` path must exist on every executor.
    """
    return apply_text_udf(
        text, lambda texts: encoder(tokenizer_file, end_id).encode(texts), "binary"
    )


class Encoder:
    """Encodes batches of texts, with a bounded cache of token ids for chunks that repeat within a batch."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_at_chunk_boundaries(
            json.loads(self._tokenizer.to_str())
        )
        self._known = {bytes([END_MARK]): end_id.to_bytes(ID_BYTES, "little")}

    def encode(self, column: pa.Array) -> pa.Array:
        """Encode each text as one binary value of packed token ids."""
        texts = Packed.marked(column)
        bounds = (
            _find_chunk_offsets(texts)
            if self._may_cut
            else np.union1d(texts.offsets, texts.offsets[1:] - 1)
        )
        chunks = Packed(texts.data, bounds).to_arrow().dictionary_encode()
        counts = np.bincount(chunks.indices.to_numpy()).tolist()
        ids = Packed.of(
            self._encode_distinct(chunks.dictionary, counts).take(chunks.indices)
        )
        return Packed(
            ids.data, ids.offsets[np.searchsorted(bounds, texts.offsets)]
        ).to_arrow()

    def _encode_distinct(
        self, distinct_chunks: pa.Array, counts: list[int]
    ) -> pa.Array:
        chunks = distinct_chunks.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, chunks))
        cache_misses = [
            index for index, cached_ids in enumerate(ids) if cached_ids is None
        ]
        # Each Encoding object takes about a kilobyte, so encode in small batches to limit memory usage.
        for start in range(0, len(cache_misses), _CHUNKS_PER_BATCH):
            indices = cache_misses[start : start + _CHUNKS_PER_BATCH]
            texts = [chunks[index].decode(errors="replace") for index in indices]
            for index, encoding in zip(
                indices,
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
            ):
                ids[index] = array("I", encoding.ids).tobytes()
        for index in cache_misses:
            should_cache = (
                counts[index] > 1 and len(chunks[index]) <= _MAX_CACHED_CHUNK_BYTES
            )
            if should_cache and len(self._known) < _MAX_CACHED_CHUNKS:
                self._known[chunks[index]] = ids[index]
        return pa.array(ids, pa.large_binary())


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str, end_id: int) -> Encoder:
    """Return the cached per-process encoder. It defaults to one thread, since Spark already runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_file, end_id)


def _find_chunk_offsets(texts: Packed) -> np.ndarray:
    """Return the chunk offsets of `END_MARK`-terminated texts. Each end marker is a separate chunk."""
    is_boundary = np.ones(len(texts.data) + 1, bool)
    is_boundary[1:-1] = (
        texts.translated(_BEFORE_CUT)[:-1] & texts.translated(_AFTER_CUT)[1:]
    )
    is_boundary[2:-1] |= (texts.data[:-2] == _ACCENTED_LETTER_LEAD) & (
        texts.data[2:] == ord(" ")
    )
    return np.flatnonzero(is_boundary)


def _splits_at_chunk_boundaries(config: dict) -> bool:
    """Check whether the tokenizer already splits its input wherever `_find_chunk_offsets` would."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }.items() <= pre_tokenizer.items()
    return (
        is_byte_level
        and not config["normalizer"]
        and all(map(_is_chunk_safe_token, config["added_tokens"]))
    )


def _is_chunk_safe_token(token: dict) -> bool:
    uses_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not uses_context
        and len(_find_chunk_offsets(Packed.marked(pa.array([token["content"]])))) == 3
    )
