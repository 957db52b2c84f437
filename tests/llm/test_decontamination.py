"""Test that decontamination detects verbatim and paraphrased benchmark items without flagging clean documents."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bateia.llm import latent
from bateia.llm.decontamination import Decontamination, common_subsequence_length
from tests.llm.support import EDGE_CASE_ROWS, generate_text, table

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_common_subsequence_length_matches_dynamic_programming(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1, j + 1] = (
                lengths[i, j] + 1
                if a == b
                else max(lengths[i, j + 1], lengths[i + 1, j])
            )
    assert common_subsequence_length(left, right) == lengths[-1, -1]


def test_word_hashes_ignore_case_and_punctuation_in_any_script():
    hashes = latent.hash_normalized_words(
        pa.array(["“Éa”\xa0B—c, 汉字", "éa b c 汉 字"])
    )
    assert hashes.offsets.tolist() == [0, 5, 10] and np.array_equal(
        hashes.data[:5], hashes.data[5:]
    )


def test_distributed_svd_approximates_exact_svd(spark):
    passages = latent.Passages.of(
        latent.hash_normalized_words(
            pa.array(
                [generate_text(n % 6, 24) + generate_text(n, 8) for n in range(90)]
            )
        )
    )
    idf = np.random.default_rng(0).uniform(1, 3, latent.NUM_TERMS).astype(
        np.float32
    ) * (np.arange(latent.NUM_TERMS) > 0)
    terms_df = spark.createDataFrame(
        pa.table({"terms": passages.terms(), "weight": np.ones(90)})
    ).repartition(3)
    basis = (
        latent.fit_term_vectors(terms_df, idf, rank=6)() / np.maximum(idf, 1)[:, None]
    )

    counts = [
        np.bincount(np.frombuffer(terms, "u2"), minlength=latent.NUM_TERMS)
        for terms in passages.terms().to_pylist()
    ]
    matrix = np.array(counts) * idf
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    assert np.allclose(basis.T @ basis, np.eye(6), atol=1e-3)
    assert ((matrix @ basis) ** 2).sum() >= 0.99 * np.linalg.eigvalsh(
        matrix @ matrix.T
    )[-6:].sum()


def perturb_text(text: str, interval: int) -> str:
    """Change case and punctuation, and replace one word in every `interval`, excluding the last five."""
    words = text.upper().split()
    return " ; ".join(
        "other" if n % interval == 0 and n < len(words) - 5 else word
        for n, word in enumerate(words)
    )


def test_detects_injected_items_without_false_positives(spark):
    rng = random.Random(0)
    items = [
        (n, generate_text(5000 + n, rng.randint(12, 90)), None) for n in range(300)
    ]
    question = generate_text(6000, 40)
    edge_case_items = [
        items[0],
        (None, None, None),
        (301, "", ""),
        (302, "one", None),
        (303, question, "Forty-two cats"),
    ]
    edge_case_items.append((304, generate_text(6001, 400), None))

    def pad_text(seed: int, text: str) -> str:
        return f"{generate_text(seed, rng.randint(0, 90))} {text} {generate_text(seed + 2000, rng.randint(0, 90))}"

    verbatim = [(n, pad_text(n, items[n][1])) for n in range(100)]
    paraphrased = [
        (n, pad_text(n, perturb_text(items[n][1], 6))) for n in range(100, 200)
    ]
    reordered = [
        (n, pad_text(n, " ".join(reversed(items[n][1].split()))))
        for n in range(200, 220)
    ]
    question_prefix = " ".join(question.split()[:22])
    partial_matches = [
        (400, f"{question_prefix} so FORTY TWO cats"),
        (401, f"{question_prefix} so forty dogs"),
    ]
    partial_matches.append(
        (402, pad_text(402, " ".join(generate_text(6001, 400).split()[150:200])))
    )
    clean = [(n, generate_text(n, 300)) for n in range(500, 700)]
    rows = verbatim + paraphrased + reordered + partial_matches + clean + EDGE_CASE_ROWS

    marked = (
        Decontamination()
        .mark(
            table(spark, rows), table(spark, items + edge_case_items, BENCHMARK_SCHEMA)
        )
        .collect()
    )
    leaks_by_doc = {row.doc_id: row.leaks for row in marked if row.leaks}
    assert len(marked) == len(rows) and {row.score for row in marked} == {"extra"}
    assert [
        (leak.item_id, leak.overlap, leak.has_answer) for leak in leaks_by_doc.pop(400)
    ] == [(303, 0.55, True)]
    assert [(leak.item_id, leak.has_answer) for leak in leaks_by_doc.pop(402)] == [
        (304, False)
    ]
    assert all(
        doc_id < 200 and [leak.item_id for leak in leaks] == [doc_id]
        for doc_id, leaks in leaks_by_doc.items()
    )
    assert all(
        doc_id in leaks_by_doc and leaks_by_doc[doc_id][0].overlap == 1
        for doc_id, _ in verbatim
    )
    assert sum(doc_id in leaks_by_doc for doc_id, _ in paraphrased) >= 95


def test_cosine_search_has_high_recall_against_exhaustive_search(spark):
    items = [(n, generate_text(5000 + n, 12 + 2 * n), None) for n in range(40)]
    texts = [
        f"{generate_text(n, n % 50)} {perturb_text(items[n % 40][1], 4 + n // 40)} {generate_text(n + 500, 20)}"
        for n in range(160)
    ]
    documents_df = table(spark, list(enumerate(texts)))
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)

    def find_pairs(decontamination: Decontamination) -> set:
        return {
            (row.doc_id, leak.item_id)
            for row in decontamination.mark(documents_df, benchmark_df).collect()
            for leak in row.leaks
        }

    approximate = find_pairs(Decontamination())
    exhaustive = find_pairs(Decontamination(min_cosine=-2, rank=8))
    assert len(exhaustive) == len(texts) and approximate <= exhaustive
    assert len(approximate) >= 0.9 * len(exhaustive)


def find_leaked_pairs(spark, texts: list[str], items: list[str]) -> set:
    benchmark_df = table(spark, list(enumerate(items)), "item_id long, text string")
    marked = (
        Decontamination()
        .mark(table(spark, list(enumerate(texts))), benchmark_df)
        .collect()
    )
    return {(row.doc_id, leak.item_id) for row in marked for leak in row.leaks}


def test_detects_all_short_items_in_large_benchmark(spark):
    # Synthetic leaks: verbatim copies, paraphrases, and copies with a filler word between every pair of words.
    items = [generate_text(5000 + n, 8 + n % 13) for n in range(2000)]
    injected_leaks = [(n, items[n]) for n in range(200)]
    injected_leaks += [
        (n, perturb_text(items[n], 4)) for n in range(200, 400) if n % 13 >= 4
    ]
    injected_leaks += [
        (n, f" word{n} ".join(items[n].split())) for n in range(400, 600)
    ]
    texts = [
        f"{generate_text(n, n % 50)} {leak_text} {generate_text(n + 1000, n % 37)}"
        for n, leak_text in injected_leaks
    ]
    assert find_leaked_pairs(spark, texts, items) == {
        (doc_id, n) for doc_id, (n, _) in enumerate(injected_leaks)
    }


def test_detects_excerpts_at_any_offset(spark):
    words = [f"word{n}" for n in range(59)]
    excerpts = [
        words[start : start + length]
        for length in (23, 24, 30)
        for start in range(60 - length)
    ]
    texts = [
        f"{generate_text(n, n % 50)} {' '.join(excerpt)} {generate_text(n + 500, 20)}"
        for n, excerpt in enumerate(excerpts)
    ]
    expected = {(n, 0) for n, excerpt in enumerate(excerpts) if len(excerpt) >= 24}
    assert find_leaked_pairs(spark, texts, [" ".join(words)]) == expected


def test_searches_all_benchmark_blocks(spark):
    items = [(n, generate_text(n, 30), None) for n in range(6)]
    documents_df = table(spark, [(n, generate_text(n, 30)) for n in range(8)])
    clean_df = Decontamination(rank=8, block_bytes=600).drop(
        documents_df, table(spark, items, BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [6, 7]


def test_handles_empty_tables(spark):
    decontamination = Decontamination(rank=8)
    benchmark_df = table(
        spark, [(1, generate_text(1, 30))], "item_id long, text string"
    )
    assert decontamination.mark(table(spark, []), benchmark_df).collect() == []
    assert (
        decontamination.drop(
            table(spark, [(1, None), (2, "")]), benchmark_df.limit(0)
        ).count()
        == 2
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    # Synthetic corpus of 75,000 passages, with one word unique to each document.
    texts = [(n, f"only{n} " + "filler " * 4015) for n in range(300)]
    (index,) = Decontamination(rank=8).indexes(
        table(spark, texts),
        table(spark, [(1, generate_text(1, 30), None)], BENCHMARK_SCHEMA),
    )
    unique_term_ids = latent.to_term_ids(
        latent.hash_normalized_words(pa.array([f"only{n}" for n in range(300)])).data
    )
    assert index._term_vectors[unique_term_ids].any(axis=1).all()


def test_full_texts_and_individual_passages_yield_same_latent_space(spark):
    texts = [generate_text(n % 5, 7 * n) for n in range(30)] + ["", "again " * 3000]
    passages = latent.Passages.of(latent.hash_normalized_words(pa.array(texts)))
    terms_df = latent.extract_terms(
        table(spark, list(enumerate(texts))).select("text")
    ).selectExpr("*", "1D AS weight")
    idf, passage_count = latent.compute_idf(terms_df)
    basis = (
        latent.fit_term_vectors(terms_df, idf, rank=4, power_iterations=3)()
        / np.maximum(idf, 1e-9)[:, None]
    )

    counts = [
        np.bincount(np.frombuffer(terms, "u2"), minlength=latent.NUM_TERMS)
        for terms in passages.terms().to_pylist()
    ]
    matrix = np.array(counts) * idf
    assert passage_count == len(matrix) and np.allclose(
        passages.squared_lengths(idf), (matrix**2).sum(axis=1)
    )
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    assert ((matrix @ basis) ** 2).sum() >= 0.99 * np.linalg.eigvalsh(
        matrix @ matrix.T
    )[-4:].sum()
