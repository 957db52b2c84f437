"""Test that every pipeline stage is reflected in the packed sequences. The credential is synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bateia.llm.tokens import default_tokenizer
from tests.llm.support import EDGE_CASE_ROWS, canonicalize_rows, generate_text, table
from tests.support import SimulatedCrash, write_files

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return table(
        spark,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        DOCUMENT_SCHEMA,
    )


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items) -> str:
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_drops_low_quality_duplicate_and_contaminated_documents_and_masks_secrets(
    spark, tmp_path
):
    clean_docs = {n: generate_text(n, 120) for n in range(40)}
    benchmark_item = generate_text(77, 30)
    low_quality_docs = {
        n: generate_text(n, 80).replace(" ", "$$$ ") for n in range(40, 60)
    }
    injected_docs = {
        60: clean_docs[0],
        61: clean_docs[1] + " and a little more",
        62: f"{generate_text(62, 50)} {benchmark_item} {generate_text(63, 50)}",
        63: f"{generate_text(64, 100)} password=not-a-real-one",
    }
    labels = [(n, int(n in clean_docs)) for n in range(5, 55)] + [
        (900, 1),
        (901, 1),
        (902, 1),
        (None, None),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*(clean_docs | low_quality_docs | injected_docs).items(), *EDGE_CASE_ROWS],
        labels,
        [(1, benchmark_item)],
    )

    tokens_by_doc = defaultdict(list)
    for piece in sorted(
        corpus_pipeline.run(spark, corpus_dir).collect(), key=lambda piece: piece.piece
    ):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    decode = Tokenizer.from_file(default_tokenizer()).decode
    texts = {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert {
        doc_id: texts[doc_id] for doc_id in range(64) if doc_id in texts
    } == clean_docs | {63: f"{generate_text(64, 100)} password=<SECRET>"}
    assert all(
        texts[doc_id] == (text or "")
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id in (900, 901, None, 904, 2**62)
    )


def test_masking_preserves_nulls_and_updates_length(spark):
    documents_df = documents(spark, [(1, "é token=not-a-real-one"), (2, None)])
    masked_df = corpus_pipeline.mask_secrets(spark, documents_df, "")
    assert masked_df.dtypes == documents_df.dtypes
    actual = masked_df.select("doc_id", "text", "n_chars").collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        [(1, "é token=<SECRET>", 16), (2, None, None)]
    )


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    corpus_dir = write_corpus(spark, tmp_path, [(1, "token=not-a-real-one")], [], [])
    work_dir = write_files(
        tmp_path / "work[1]", {"packing/unfinished/part-0.parquet": "cut off"}
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("secret_scan", corpus_pipeline.mask_secrets), ("packing", simulate_crash)],
    )
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, corpus_dir, work_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("secret_scan", simulate_crash), ("packing", corpus_pipeline.pack_sequences)],
    )
    (piece,) = corpus_pipeline.run(spark, corpus_dir, work_dir).collect()
    token_ids = np.frombuffer(piece.ids, "<u4").tolist()
    assert (
        Tokenizer.from_file(default_tokenizer()).decode(token_ids[:-1])
        == "token=<SECRET>"
    )
