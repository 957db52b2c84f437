"""Test that token IDs match the reference tokenizer and round-trip through seekable files."""

import io
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bateia.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from bateia.llm.token_files import read_token_files, write_token_files
from bateia.llm.tokens import Encoder, default_tokenizer
from tests.llm.support import EDGE_CASE_ROWS, canonicalize_rows, generate_text, table

FRAGMENTS = [
    *" \n\t\r.,!?'sdtaé×7\xa0\x85\u2003\u3000汉",
    "  ",
    "'ll",
    "<|endoftext|>",
    "word",
    "\x1c",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path, 7)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_same_token_ids(texts):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]

    assert_same_token_ids()


def seekable_file(content: bytes) -> io.BytesIO:
    file = io.BytesIO()
    writer = SeekableWriter(file, frame_bytes=100)
    writer.write(content[:130])
    writer.write(content[130:])
    writer.finish()
    return file


def test_seekable_file_supports_range_reads_and_standard_decompression():
    content = generate_text(1, 200).encode()
    file = seekable_file(content)
    reader = SeekableReader(file)
    for start, length in [
        (0, 1),
        (99, 2),
        (100, 100),
        (250, 0),
        (0, len(content)),
        (len(content) - 1, 1),
    ]:
        assert reader.read(start, length) == content[start : start + length]
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(file.getvalue(), read_across_frames=True)
        .read()
        == content
    )


def test_corruption_is_detected_and_isolated_to_its_frame():
    content = bytes(range(250))
    file_bytes = bytearray(seekable_file(content).getvalue())
    file_bytes[50] ^= 1
    reader = SeekableReader(io.BytesIO(file_bytes))
    assert reader.read(100, 150) == content[100:]
    with pytest.raises(CorruptFileError, match="frame 0"):
        reader.read(0, 1)
    with pytest.raises(CorruptFileError, match="seek table"):
        SeekableReader(io.BytesIO(file_bytes[:-1]))


def test_documents_round_trip_in_id_order_with_contiguous_offsets(spark, tmp_path):
    rows = [(40 - n, generate_text(n, 50)) for n in range(40)] + EDGE_CASE_ROWS
    store_dir = str(tmp_path / "token store")
    write_token_files(
        table(spark, rows), store_dir, default_tokenizer(), frame_tokens=64
    )
    Path(store_dir, "data", "00000000-left-by-a-lost-task.zst").write_bytes(b"half")
    stored_rows = sorted(
        read_token_files(spark, store_dir).collect(), key=lambda row: row.start
    )

    encode = Tokenizer.from_file(default_tokenizer()).encode
    expected = [
        (doc_id, encode(text or "", add_special_tokens=False).ids + [0])
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]

    requested_ids_df = table(spark, [(7,), (7,), (901,), (12345,)], "doc_id long")
    filtered_rows = read_token_files(spark, store_dir, requested_ids_df).collect()
    assert canonicalize_rows(filtered_rows) == canonicalize_rows(
        row for row in stored_rows if row.doc_id in (7, 901)
    )


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), default_tokenizer())
    assert read_token_files(spark, str(tmp_path)).collect() == []
