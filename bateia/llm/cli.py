"""The corpus CLI. Each command reads one Parquet table and writes a new directory, so commands can be chained."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.llm.decontamination import Decontamination
from bateia.llm.html_text import main_text
from bateia.llm.near_duplicates import NearDuplicates
from bateia.llm.packing import (
    CAPACITY,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from bateia.llm.quality import QualityModel, TrainingConfig, train_quality_model
from bateia.llm.queries import MIN_QUALITY
from bateia.llm.repeats import remove_repeats
from bateia.llm.secret_scan import SecretScanner
from bateia.llm.syncmers import Syncmers
from bateia.llm.token_files import write_token_files
from bateia.llm.tokens import default_tokenizer
from bateia.llm.warc import archive_pages
from bateia.operators.shape import project
from bateia.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from spark-submit or spark-defaults.conf."""
    args = _build_parser().parse_args(argv)
    result = args.action(build_session().read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)


def _archive(pages: DataFrame, args: Namespace) -> None:
    archive_pages(pages, args.output, args.date)


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    return project(pages, doc_id="page_id", text=main_text("html"), url="url")


def _train(documents: DataFrame, args: Namespace) -> None:
    spark = documents.sparkSession
    config = TrainingConfig(shard_examples=args.shard_examples)
    train_quality_model(
        documents, spark.read.parquet(args.labels), training=config
    ).save(spark, args.output)


def _filter(documents: DataFrame, args: Namespace) -> DataFrame:
    return documents.filter(
        QualityModel.load(documents.sparkSession, args.model).score("text")
        >= args.min_score
    )


def _dedup(documents: DataFrame, args: Namespace) -> DataFrame:
    return NearDuplicates(args.threshold).drop(documents)


def _remove_repeats(documents: DataFrame, args: Namespace) -> DataFrame:
    """Remove repeated substrings. Any partial UTF-8 character left behind becomes the replacement character."""
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return project(
        remove_repeats(documents, args.min_bytes),
        "doc_id",
        text=text,
        removed="removed",
    )


def _decontaminate(documents: DataFrame, args: Namespace) -> DataFrame:
    return Decontamination().drop(
        documents, documents.sparkSession.read.parquet(args.benchmark)
    )


def _mask(documents: DataFrame, args: Namespace) -> DataFrame:
    return documents.withColumn("text", SecretScanner().masked("text"))


def _locate(documents: DataFrame, args: Namespace) -> DataFrame:
    return Syncmers().locate(
        documents.sparkSession.read.parquet(args.passages), documents
    )


def _pack(documents: DataFrame, args: Namespace) -> DataFrame:
    pieces = split_into_pieces(
        documents, args.tokenizer or default_tokenizer(), args.capacity, args.end_id
    )
    return assemble_sequences(pack_pieces(pieces, args.capacity))


def _tokenize(documents: DataFrame, args: Namespace) -> None:
    write_token_files(
        documents, args.output, args.tokenizer or default_tokenizer(), args.end_id
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m bateia.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "input",
            help="Parquet documents (doc_id, text) or pages (page_id, url, html)",
        )
        command.add_argument("output", help="a new folder")
        command.set_defaults(action=action)
        return command

    archive_cmd = add_command(
        "archive", _archive, "store pages as WARC records, each payload once"
    )
    archive_cmd.add_argument(
        "--date", required=True, help="when they were captured, as 2026-01-31T12:00:00Z"
    )
    add_command("extract", _extract, "turn pages into documents of their main text")
    train_cmd = add_command("train", _train, "fit a quality model and save it")
    train_cmd.add_argument(
        "--labels", required=True, help="Parquet table of doc_id and quality, 0 or 1"
    )
    train_cmd.add_argument(
        "--shard-examples",
        type=int,
        default=TrainingConfig.shard_examples,
        help="labels per learning task",
    )
    filter_cmd = add_command(
        "filter", _filter, "keep the documents that a quality model accepts"
    )
    filter_cmd.add_argument(
        "--model", required=True, help="the folder that `train` wrote"
    )
    filter_cmd.add_argument(
        "--min-score", type=float, default=MIN_QUALITY, help="lowest score that stays"
    )
    dedup_cmd = add_command(
        "dedup", _dedup, "keep one document of each group of near copies"
    )
    dedup_cmd.add_argument(
        "--threshold",
        type=float,
        default=NearDuplicates.threshold,
        help="lowest similarity of a link",
    )
    trim_cmd = add_command(
        "trim", _remove_repeats, "cut out later occurrences of long repeated strings"
    )
    trim_cmd.add_argument(
        "--min-bytes",
        type=int,
        default=100,
        help="shortest string that counts as a repeat",
    )
    decontaminate_cmd = add_command(
        "decontaminate", _decontaminate, "drop the documents that hold a benchmark item"
    )
    decontaminate_cmd.add_argument(
        "--benchmark",
        required=True,
        help="Parquet table of item_id, text and, if known, answer",
    )
    add_command("mask", _mask, "replace credentials by a mask")
    locate_cmd = add_command(
        "locate", _locate, "find where passages stand in the documents"
    )
    locate_cmd.add_argument(
        "--passages", required=True, help="Parquet table of passage_id and text"
    )
    pack_cmd = add_command(
        "pack", _pack, "pack documents into training sequences, one row each"
    )
    pack_cmd.add_argument(
        "--capacity", type=int, default=CAPACITY, help="most tokens of a sequence"
    )
    tokenize_cmd = add_command(
        "tokenize", _tokenize, "write token ids as seekable Zstandard files"
    )
    for command in (pack_cmd, tokenize_cmd):
        command.add_argument(
            "--tokenizer",
            help="tokenizer file; by default the byte-level BPE in $TOKENIZER_DIR",
        )
        command.add_argument(
            "--end-id", type=int, default=0, help="the id that ends each document"
        )
    return parser
