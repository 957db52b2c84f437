"""Test that packing assigns each piece exactly once, leaves no gaps, and uses a near-minimal number of sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bateia.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from bateia.llm.packing_plan import pack_best_fit, build_linear_groups, plan_packing
from bateia.llm.tokens import default_tokenizer
from tests.llm.support import EDGE_CASE_ROWS, canonicalize_rows, generate_text, table


def count_sequences(runs) -> int:
    return sum(run.count for run in runs)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 9) | st.integers(1, 10**12)),
    st.integers(1, 20),
    st.sampled_from([0.1, 0.25, 1 / 3]),
)
def test_plan_assigns_each_piece_exactly_once(histogram, num_groups, small_share):
    packed_counts = Counter()
    for run in plan_packing(histogram, 64, num_groups, small_share):
        assert (
            run.count > 0
            and 0
            < sum(length * copies for length, copies in run.layout)
            == 64 - run.room
            <= 64
        )
        for length, copies in run.layout:
            packed_counts[length] += run.count * copies
    assert packed_counts == histogram


def test_groups_have_equal_cardinality():
    groups = build_linear_groups({90: 1, 80: 4, 70: 2, 60: 2}, 3)
    assert list(map(list, groups)) == [
        [(90, 1), (80, 2)],
        [(80, 2), (70, 1)],
        [(70, 1), (60, 2)],
    ]


def test_plan_outperforms_best_fit_on_its_known_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(pack_best_fit([], histogram, 100)) == 1100
    assert (
        count_sequences(plan_packing(histogram, 100, groups=50, small_share=0.2)) == 900
    )


def test_typical_lengths_pack_close_to_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    assert (
        count_sequences(plan_packing(Counter(lengths.tolist()), 2048, 1024, 1 / 3))
        <= 1.001 * lengths.sum() / 2048
    )


def test_pieces_cover_documents_and_fill_sequences_without_gaps(spark):
    rows = (
        [(n, generate_text(n, n % 70)) for n in range(150)]
        + [(1000 + n, "same text") for n in range(80)]
        + EDGE_CASE_ROWS
    )
    packed_df = pack_pieces(
        split_into_pieces(table(spark, rows), default_tokenizer(), capacity=128),
        capacity=128,
    )
    pieces = packed_df.collect()

    encode = Tokenizer.from_file(default_tokenizer()).encode
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 128 + 1, len(token_ids) + 1, 128),
        ]
        expected += [
            (doc_id, n, start, end - start, token_ids[start:end].tobytes())
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert canonicalize_rows(piece[:5] for piece in pieces) == canonicalize_rows(
        expected
    )

    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset * 4 == len(sequences[piece.sequence_id])
            and piece.offset + piece.length <= 128
        )
        sequences[piece.sequence_id] += piece.ids
    assert len(sequences) <= sum(piece.length for piece in pieces) / 128 + 3
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long"
    (row,) = pack_pieces(table(spark, [(1, 0, 5)], schema)).collect()
    assert (row.rank, row.row, row.sequence_id, row.offset) == ("extra", "extra", 0, 0)
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(1, 0, 0), (2, 0, None), (3, 0, 2049)], schema))


def test_empty_table_yields_no_pieces(spark):
    assert (
        pack_pieces(split_into_pieces(table(spark, []), default_tokenizer())).collect()
        == []
    )
