"""Test that anchors are exactly the closed syncmers and are independent of the surrounding text."""

import pytest
from pyspark.sql import functions as F

from bateia.llm.syncmers import Syncmers, fingerprint_to_hex, jaccard_similarity
from bateia.operators.shape import create_local_df, project
from tests.llm.support import EDGE_CASE_ROWS, generate_text, table


@pytest.mark.parametrize(
    "syncmers", [Syncmers(), Syncmers(k=5, s=2), Syncmers(k=3, s=2)]
)
def test_anchors_match_closed_syncmer_definition(spark, syncmers):
    k, s = syncmers.k, syncmers.s
    texts = [
        generate_text(1, 150),
        "ab" * 40,
        "x" * k,
        "x" * (k - 1),
        "汉字é" * 9,
        "",
        None,
    ]
    encoded_texts = [(text or "").encode() for text in texts]
    smers = {
        (data[pos : pos + s],) for data in encoded_texts for pos in range(len(data))
    }
    hash_by_smer = dict(
        create_local_df(spark, smers, "smer binary")
        .select("smer", F.hash("smer"))
        .collect()
    )
    anchors_df = table(spark, list(enumerate(texts))).select(
        "doc_id", syncmers.anchors("text")["position"]
    )
    for doc_id, positions in anchors_df.collect():
        data, expected = encoded_texts[doc_id], []
        for start in range(len(data) - k + 1):
            smer_hashes = [
                hash_by_smer[data[pos : pos + s]]
                for pos in range(start, start + k - s + 1)
            ]
            if smer_hashes.index(min(smer_hashes)) in (0, k - s):
                expected.append(start)
        assert positions == expected
        assert all(
            next_pos - pos <= k - s for pos, next_pos in zip(positions, positions[1:])
        )


def test_jaccard_similarity_reflects_overlap_without_python_udfs(spark):
    text = generate_text(1, 400)
    pairs = [
        (text, text[:1000] + generate_text(2, 200)),
        (text, generate_text(3, 400)),
        ("a", "b"),
        ("", None),
    ]
    pairs += [(edge_case, edge_case) for _, edge_case in EDGE_CASE_ROWS]
    pairs_df = table(spark, pairs, "a string, b string")
    fingerprint = Syncmers().fingerprint
    fingerprints_df = project(pairs_df, a=fingerprint("a"), b=fingerprint("b"))
    result = project(
        fingerprints_df,
        near=jaccard_similarity("a", "b"),
        a=fingerprint_to_hex("a"),
        b=fingerprint_to_hex("b"),
        n=F.size("a"),
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    overlapping, unrelated, short, *identical = result.collect()
    assert 0.2 < overlapping.near < 0.5 and unrelated.near == short.near == 0
    assert all(
        row.near == 1 and row.a == row.b and len(row.a) == 8 * row.n
        for row in identical
    )
    assert pairs_df.limit(0).select(fingerprint("a")).collect() == []


def test_locate_returns_passage_byte_offsets(spark):
    passage = generate_text(1, 60)
    prefix = generate_text(2, 35)
    rows = [
        (1, prefix + passage + prefix + passage),
        (2, passage),
        (2, passage),
        (3, prefix),
    ] + EDGE_CASE_ROWS
    passages = table(
        spark, [(7, passage), (8, None), (9, "short")], "passage_id long, text string"
    )
    matches = Syncmers().locate(passages, table(spark, rows)).collect()
    first_offset = len(prefix.encode())
    second_offset = len((prefix + passage + prefix).encode())
    assert sorted(row[:3] for row in matches) == [
        (7, 1, first_offset),
        (7, 1, second_offset),
        (7, 2, 0),
    ]
    assert (
        len(
            {
                (row.n_anchors, row.start - row.shift, row.end - row.shift)
                for row in matches
            }
        )
        == 1
    )
