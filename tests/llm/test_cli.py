"""End-to-end CLI tests, from web pages to token IDs. The pages and the credential are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from bateia.llm.cli import main
from bateia.llm.token_files import read_token_files
from bateia.llm.tokens import default_tokenizer
from bateia.llm.warc import read_records
from tests.llm.support import generate_text, table
from tests.support import collect_sorted_rows


def run(base_dir, command: str) -> None:
    main([arg.format(base_dir) for arg in command.split()])


def test_commands_convert_pages_to_clean_packed_sequences(spark, tmp_path):
    clean_texts = [generate_text(n, 100) for n in range(20)]
    benchmark_item = generate_text(77, 30)
    low_quality_texts = [
        generate_text(n, 80).replace(" ", "$$$ ") for n in range(20, 30)
    ]
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        f"{generate_text(31, 50)} {benchmark_item}",
        f"{generate_text(32, 100)} password=not-a-real-one",
    ]
    pages = [(n, "u", f"<nav>Home</nav><p>{text}</p>") for n, text in enumerate(texts)]
    table(spark, pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages"
    )
    table(
        spark, [(n, int(n < 20)) for n in range(28)], "doc_id long, quality int"
    ).write.parquet(f"{tmp_path}/labels")
    table(spark, [(1, benchmark_item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/items"
    )

    run(tmp_path, "archive {}/pages {}/archive --date 2026-01-31T12:00:00Z")
    run(tmp_path, "extract {}/pages {}/texts")
    run(tmp_path, "train {}/texts {}/model --labels {}/labels")
    run(tmp_path, "filter {}/texts {}/good --model {}/model")
    run(tmp_path, "dedup {}/good {}/unique")
    run(tmp_path, "decontaminate {}/unique {}/clean --benchmark {}/items")
    run(tmp_path, "mask {}/clean {}/masked")
    run(tmp_path, "pack {}/masked {}/sequences --capacity 512")
    run(tmp_path, "tokenize {}/masked {}/tokens")

    decode = Tokenizer.from_file(default_tokenizer()).decode
    token_rows = collect_sorted_rows(
        read_token_files(spark, f"{tmp_path}/tokens"), "doc_id", "ids"
    )
    decoded_texts = [
        decode(np.frombuffer(ids, "<u4")[:-1].tolist()) for _, ids in token_rows
    ]
    assert decoded_texts == [
        *clean_texts,
        f"{generate_text(32, 100)} password=<SECRET>",
    ]
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == [
        doc_id for doc_id, _ in token_rows
    ]
    assert all(
        row.ids == b"".join(map(dict(token_rows).get, row.doc_ids))
        and len(row.ids) <= 4 * 512
        for row in sequences
    )
    assert read_records(spark, f"{tmp_path}/archive").count() == len(pages)


def test_locates_and_trims_duplicate_passage_and_refuses_to_overwrite_output(
    spark, tmp_path
):
    passage = generate_text(1, 60)
    table(spark, [(1, f"{passage}é"), (2, f"#{passage}è")]).write.parquet(
        f"{tmp_path}/texts"
    )
    table(spark, [(7, passage)], "passage_id long, text string").write.parquet(
        f"{tmp_path}/passages"
    )

    run(tmp_path, "locate {}/texts {}/places --passages {}/passages")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/places"), "passage_id", "doc_id", "shift"
    ) == [(7, 1, 0), (7, 2, 1)]
    run(tmp_path, "trim {}/texts {}/trimmed")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/trimmed"), "doc_id", "text"
    ) == [(1, f"{passage}é"), (2, "#�")]
    with pytest.raises(AnalysisException, match="already exists"):
        run(tmp_path, "mask {}/texts {}/trimmed")
