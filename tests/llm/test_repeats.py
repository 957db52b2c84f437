"""Test suffix arrays against sorted suffixes, and substring deduplication against a brute-force reference."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bateia.llm.batches import Packed, text_or_empty
from bateia.llm.minimizers import segment_by_minimizer
from bateia.llm.repeats import remove_repeats
from bateia.llm.suffix_array import build_suffix_arrays
from tests.llm.support import EDGE_CASE_ROWS, canonicalize_rows, generate_text, table

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff"]), max_size=60
).map(b"".join)
TEXTS = st.lists(SMALL_ALPHABET_BYTES | st.binary(max_size=40), min_size=1, max_size=8)


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS)
def test_suffix_arrays_match_sorted_suffixes(texts):
    data, offsets = Packed.of(pa.array(texts))
    suffix_arrays = build_suffix_arrays(data, offsets)
    for text, low, high in zip(texts, offsets, offsets[1:]):
        assert (suffix_arrays[low:high] - low).tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS, st.integers(1, 12), st.integers(0, 6))
def test_each_window_belongs_to_one_segment_and_determines_its_key(
    texts, anchor_width, extra_width
):
    width = anchor_width + extra_width
    key_by_window = {}
    positions = []
    for row, start, length, key, weight in zip(
        *segment_by_minimizer(Packed.of(pa.array(texts)), width, anchor_width)
    ):
        starts = range(start, start + length - width + 1)
        windows = {texts[row][pos : pos + width] for pos in starts}
        assert all(key_by_window.setdefault(window, key) == key for window in windows)
        assert weight > 1 or len(windows) == len(starts)
        positions += [(row, pos) for pos in starts]
    assert positions == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - width + 1)
    ]


def brute_force(ordered_rows: list[tuple], width: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(ordered_rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if data[pos : pos + width] in seen:
                removal_mask[pos : pos + width] = b"\1" * width
            seen.add(data[pos : pos + width])
        kept = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"\1+", removal_mask)],
            kept,
        )
    return [results[row] for row in ordered_rows]


@pytest.mark.parametrize("width, max_segments", [(100, 24), (16, 3)])
def test_remove_repeats_matches_brute_force(spark, width, max_segments):
    rng = random.Random(0)
    passage = generate_text(1, 70)
    digits = "".join(map(str, range(100)))
    texts = [
        generate_text(n, n % 30) + passage + generate_text(100 + n, n % 7)
        for n in range(10, 70)
    ]
    texts += [generate_text(2, 120)] * 40 + [
        generate_text(2, 120).replace("the", "thé", n) for n in range(1, 5)
    ]
    texts += [
        "a" * 101,
        "b" * 3000,
        "und " * 400,
        generate_text(3, 40) * 3,
        EDGE_CASE_ROWS[-1][1][40_000:90_000],
    ]
    texts += [
        f"<{digits[:100]}>",
        f"[{digits[:100]}]",
        f"({digits[:99]})",
        digits[:60],
        digits[60:],
    ]
    texts += ["".join(rng.choices("xy", [30, 1], k=400)) for _ in range(5)]
    documents = table(
        spark, list(zip(rng.sample(range(800), len(texts)), texts)) + EDGE_CASE_ROWS
    )
    ordered_df = documents.orderBy(
        F.asc_nulls_last("doc_id"), F.hash(text_or_empty("text"))
    ).select("doc_id", "text")

    result = remove_repeats(documents, width, max_segments).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(
        brute_force(list(map(tuple, ordered_df.collect())), width)
    )


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(table(spark, [])).collect() == []
