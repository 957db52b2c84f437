"""Queries that run each operator with production parameters on a folder of `<table>.parquet` corpus tables.

Results contain digests instead of token ids and raw bytes, so runs are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.llm.decontamination import Decontamination
from bateia.llm.html_text import main_text
from bateia.llm.near_duplicates import NearDuplicates
from bateia.llm.packing import split_into_pieces, pack_pieces
from bateia.llm.quality import QualityModel, train_quality_model
from bateia.llm.repeats import remove_repeats
from bateia.llm.secret_scan import GENERIC_RULES, SecretScanner
from bateia.llm.token_files import read_token_files, write_token_files
from bateia.llm.tokens import default_tokenizer
from bateia.llm.warc import archive_pages, describe_pages, read_records
from bateia.operators.shape import project
from bateia.sources.extracts import read_extract
from bateia.storage.scratch import new_scratch_path

MIN_QUALITY = 0.3


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, token count and checksum."""
    output_path = new_scratch_path(spark)
    write_token_files(
        read_extract(spark, folder, "documents"), output_path, default_tokenizer()
    )
    return project(
        read_token_files(spark, output_path),
        "doc_id",
        "start",
        "n_tokens",
        ids_crc32=F.crc32("ids"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece with its checksum and position in a sequence of at most 2,048 tokens."""
    pieces = split_into_pieces(
        read_extract(spark, folder, "documents"), default_tokenizer()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_model(
    spark: SparkSession, documents: DataFrame, folder: str
) -> QualityModel:
    """Train a quality classifier, excluding the labels of the 20% holdout set."""
    return train_quality_model(
        documents, read_extract(spark, folder, "labels").filter(~_is_held_out())
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_extract(spark, folder, "documents")
    score = quality_model(spark, documents, folder).score("text")
    scored = project(documents, "doc_id", held_out=_is_held_out(), score=score)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, rebuild their WARC records, and describe each record's payload."""
    archive_path = new_scratch_path(spark)
    archive_pages(read_extract(spark, folder, "pages"), archive_path)
    return describe_pages(read_records(spark, archive_path))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and best match details."""
    documents, benchmark = (
        read_extract(spark, folder, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("leaks", 0)
    return project(
        Decontamination().mark(documents, benchmark),
        "doc_id",
        contaminated=F.size("leaks") > 0,
        n_items=F.size("leaks"),
        item_id=best_match.item_id,
        overlap=best_match.overlap,
        has_answer=best_match.has_answer,
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.85, and whether the document is kept."""
    return NearDuplicates(threshold=0.85).groups(
        read_extract(spark, folder, "documents")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with a count per generic rule and a digest of those rules' spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in GENERIC_RULES]
    return project(
        project(
            read_extract(spark, folder, "documents"),
            "doc_id",
            found=SecretScanner().spans("text"),
        ),
        "doc_id",
        **{f"n_{kind}": F.size(filter_by_kind(kind)).cast("long") for kind in kinds},
        base_sha256=F.sha2(format_spans(filter_by_kind(*kinds)), 256),
        spans=format_spans(F.col("found")),
    )


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return per-document removal counts and a digest of the remainder."""
    return project(
        remove_repeats(read_extract(spark, folder, "documents")),
        "doc_id",
        "n_bytes",
        n_removed=F.col("n_bytes") - F.length("kept"),
        n_spans=F.size("removed").cast("long"),
        kept_sha256=F.sha2("kept", 256),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = project(
        read_extract(spark, folder, "pages"), "page_id", "url", text=main_text("html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
