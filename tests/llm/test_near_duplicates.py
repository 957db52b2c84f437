"""Test near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bateia.llm.batches import Packed
from bateia.llm.minhash import Tensoring, build_shingle_sets
from bateia.llm.near_duplicates import NearDuplicates
from bateia.llm.set_links import find_remaining_links
from bateia.operators.shape import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, canonicalize_rows, generate_text, table
from tests.support import get_executed_plan, settings


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_component_roots(num_nodes: int, links) -> list[int]:
    roots = list(range(num_nodes))
    for a, b in links:
        low, high = sorted([roots[a], roots[b]])
        roots = [low if root == high else root for root in roots]
    return roots


def find_similar_pairs(
    shingle_sets: list[set], min_jaccard_pct: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a
        and (100 + min_jaccard_pct) * len(a & b) >= min_jaccard_pct * (len(a) + len(b))
    ]


def edited(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}"
    return " ".join(words)


def corpus() -> list[tuple]:
    words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 90)
    texts = [edited(generate_text(3, 150), n % 5, n) for n in range(100)]
    texts += [" ".join(words[start : start + 150]) for start in range(0, 200, 9)]
    texts += [f"{boilerplate} {generate_text(100 + n, 6 + n)}" for n in range(40)]
    texts += [generate_text(4, 80)] * 60 + [
        generate_text(4, 80).upper(),
        "A  b",
        "a\tB",
        "a b c",
        "É",
        "é",
    ]
    # Threshold boundary cases: the shorter text in each pair shares exactly 85 or 84 of the longer one's 100 shingles.
    texts += [
        " ".join(generate_text(seed, 104).split()[:size])
        for seed, size in [(5, 104), (5, 89), (6, 104), (6, 88)]
    ]
    return (
        list(zip(random.Random(0).sample(range(800), len(texts)), texts))
        + EDGE_CASE_ROWS
    )


def test_shingle_set_sizes_match_reference_implementation():
    texts = [text or "" for _, text in corpus()] + [
        "a a a a a a a",
        "x" * 99 + " y",
        "a\x1cb c\xa0d e f g h",
    ]
    assert np.diff(build_shingle_sets(pa.array(texts), 5).offsets).tolist() == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "shared, similarity", [(40, 0.25), (60, 3 / 7), (89, 89 / 111)]
)
def test_lsh_collision_rate_matches_theoretical_recall(shared, similarity):
    scheme = Tensoring(half_keys=11)
    values = np.random.default_rng(0).integers(2**62, size=(3000, 200 - shared))
    a, b = (
        scheme.halves(
            Packed(shingle_hashes.ravel(), np.arange(3001) * 100)
        ).data.reshape(3000, -1)
        for shingle_hashes in (values[:, :100], values[:, -100:])
    )
    collisions = (a == b)[:, ::2].any(axis=1) & (a == b)[:, 1::2].any(axis=1)
    assert collisions.mean() == pytest.approx(scheme.recall(similarity), abs=0.025)


def test_groups_match_brute_force(spark):
    rows = corpus()
    shingle_sets = [shingles(text) for _, text in rows]
    roots = find_component_roots(len(rows), find_similar_pairs(shingle_sets, 85))
    expected = []
    for (doc_id, _), shingle_set, root in zip(rows, shingle_sets, roots):
        min_doc_id = min(
            (
                row[0]
                for row, other_root in zip(rows, roots)
                if other_root == root and row[0] is not None
            ),
            default=None,
        )
        expected.append((doc_id, len(shingle_set), min_doc_id, doc_id == min_doc_id))
    assert canonicalize_rows(
        NearDuplicates(0.85).groups(table(spark, rows)).collect()
    ) == canonicalize_rows(expected)


def test_splitting_cluster_into_blocks_preserves_connected_components(spark):
    texts = [edited(generate_text(3, 150), n % 4, n) for n in range(80)]
    shingle_sets = build_shingle_sets(pa.array(texts), 5).to_lists().to_pylist()
    links = find_similar_pairs(list(map(set, shingle_sets)), 85)
    known_links = [(a, b) for a, b in links if a == 0 and b % 2]
    rows = [
        (node, 0 if (0, node) in known_links else node, shingle_set)
        for node, shingle_set in enumerate(shingle_sets)
    ]
    nodes_df = create_local_df(
        spark, rows, "node long, label long, shingles array<long>"
    )
    remaining_links = find_remaining_links(
        nodes_df, Fraction(85, 100), block_shingles=4000
    ).collect()
    assert find_component_roots(
        80, known_links + remaining_links
    ) == find_component_roots(80, links)


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, edited(text, 3, 1)),
        (3, edited(text, 3, 1)),
        (None, text),
        (8, None),
        (9, ""),
        (9, "x"),
    ]
    documents_df = table(spark, rows)
    deduplicated_df = NearDuplicates().drop(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert canonicalize_rows(
        row[:2] for row in deduplicated_df.collect()
    ) == canonicalize_rows([rows[1], *rows[4:]])


def test_drop_shuffles_documents_once_and_keeps_null_id(spark):
    documents_df = table(spark, [(None, "a b"), (None, "a b"), (1, "c"), (2, "c")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = NearDuplicates().drop(documents_df)
        # One shuffle is for the documents; the other is for the keys of the group representatives.
        assert get_executed_plan(deduplicated_df).count("Exchange") == 2
        assert canonicalize_rows(
            row[:2] for row in deduplicated_df.collect()
        ) == canonicalize_rows([(None, "a b"), (1, "c")])


def test_empty_table_has_no_groups(spark):
    assert NearDuplicates().groups(table(spark, [])).collect() == []
