"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels` and
`benchmark` tables. All but the last preserve the input columns. Null text is treated as empty but stays
null in the output, duplicate rows are deduplicated, and every stage accepts empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.llm.decontamination import Decontamination
from bateia.llm.near_duplicates import NearDuplicates
from bateia.llm.packing import split_into_pieces, pack_pieces
from bateia.llm.queries import MIN_QUALITY, quality_model
from bateia.llm.secret_scan import SecretScanner
from bateia.llm.stages import stage, read_or_compute_stage
from bateia.llm.tokens import default_tokenizer
from bateia.sources.extracts import read_extract
from bateia.storage.scratch import keeping_only_last


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return docs.filter(quality_model(spark, docs, sf_dir).score("text") >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, using a similarity threshold of 0.8."""
    return NearDuplicates().drop(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return Decontamination().drop(docs, read_extract(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in `text` and recompute `n_chars` if present."""
    masked_df = docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), SecretScanner().masked("text"))
    )
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, their checksum and its position in a sequence."""
    return pack_pieces(
        split_into_pieces(docs, default_tokenizer()).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage to read.

    By default, outputs go to the shared scratch directory and only the last is kept until process exit. With
    `work_folder`, all outputs are kept there and a rerun resumes after the last completed stage.
    """
    docs = read_extract(spark, sf_dir, "documents")
    with keeping_only_last(spark):
        for name, stage_fn in STAGES:
            compute = partial(stage_fn, spark, docs, sf_dir)
            with keeping_only_last(spark):
                docs = (
                    read_or_compute_stage(spark, f"{work_folder}/{name}", compute)
                    if work_folder
                    else stage(compute())
                )
    return docs
