"""Pre-ingestion checks on landing zone files.

The jobs read `landing_files`, which has one row per file with its name, feed, arrival time and content.
"""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.delimited import CSV_SEPARATORS, field_value, split_fields
from bateia.layers.model import Source, open_model
from bateia.operators.joins import splittable_join
from bateia.operators.shape import (
    aggregate,
    create_local_df,
    alias_columns,
    project,
    union_all,
)
from bateia.operators.tasks import map_partitions, iter_batch_rows
from bateia.sources.delimited import explode_body, header_of, with_layout
from bateia.sources.feeds import LANDED_FEEDS, TEXT_FEEDS, DelimitedFeed, Feeds
from bateia.sources.inference import compatible_type_mask, narrowest_type
from bateia.sources.landing import LandingZone
from bateia.sources.lines import open_text
from bateia.sources.listing import FileSet
from bateia.sources.schemas import SOURCE_FILE
from bateia.storage.files import qualify_path
from bateia.storage.scratch import materialize

DELIMITED_FEEDS = {
    name: feed for name, feed in TEXT_FEEDS.items() if isinstance(feed, DelimitedFeed)
}


def _read_file_headers(landing_df: DataFrame, separators: tuple[str, ...]) -> DataFrame:
    """Return the files of all feeds that use `separators`, each with its detected separator and column names."""
    feeds = [
        name for name, feed in DELIMITED_FEEDS.items() if feed.separators == separators
    ]
    return with_layout(
        landing_df.filter(F.col("feed").isin(feeds)).withColumn(
            "header", header_of("content")
        ),
        separators,
    )


def csv_type_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer column types for every CSV file, revealing where dirty values turn numeric columns into strings."""
    files = _read_file_headers(
        open_model(spark, source).raw("landing_files"), CSV_SEPARATORS
    )
    headers = files.select(
        "file_name", F.posexplode("names").alias("index", "column_name")
    )
    # Each file is a single input row, so rebalance its lines across partitions before parsing the values.
    lines = explode_body(files.select("file_name", "separator", "content")).hint(
        "rebalance"
    )
    fields = lines.select(
        "file_name", F.posexplode(split_fields("line", "separator", CSV_SEPARATORS))
    )
    values = project(fields, "file_name", index="pos", value=field_value(F.col("col")))
    column_stats = aggregate(
        values,
        ["file_name", "index"],
        value_count=F.count("value"),
        fits=F.bit_and(compatible_type_mask(F.col("value"))),
    )
    return project(
        headers.join(column_stats, ["file_name", "index"], "left").fillna(
            0, ["value_count"]
        ),
        "file_name",
        column_position=F.col("index") + 1,
        column_name="column_name",
        value_count="value_count",
        inferred_type=narrowest_type(F.col("fits")),
    )


def dq_landing_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List missing and extra columns in each delimited file's header, compared with its raw table schema."""
    landing_df = open_model(spark, source).raw("landing_files")
    separator_sets = sorted({feed.separators for feed in DELIMITED_FEEDS.values()})
    files = union_all(
        _read_file_headers(landing_df, separators) for separators in separator_sets
    )
    expected = F.coalesce(
        *(
            F.when(F.col("feed") == name, F.lit(feed.schema.names))
            for name, feed in DELIMITED_FEEDS.items()
        )
    )
    differences = project(
        files,
        "file_name",
        "feed",
        missing=F.array_except(expected, "names"),
        extra=F.array_except("names", expected),
    )
    drift_df = differences.unpivot(
        ["file_name", "feed"], ["missing", "extra"], "drift", "names"
    )
    return project(
        drift_df, "file_name", "feed", column_name=F.explode("names"), drift="drift"
    )


def dq_resent_files(spark: SparkSession, source: Source) -> DataFrame:
    """List exact duplicates of earlier files in the same feed, each with its original file.

    Contents are compared by SHA-256, so they are read once and never shuffled.
    """
    landing_df = (
        open_model(spark, source).raw("landing_files").filter(F.col("content") != "")
    )
    return _find_duplicate_files(
        project(
            landing_df, "file_name", "feed", "landed_at", digest=F.sha2("content", 256)
        )
    )


def _find_duplicate_files(digests: DataFrame) -> DataFrame:
    files = materialize(digests)
    earliest = F.min(
        F.struct(
            *alias_columns(original_landed_at="landed_at", original_file="file_name")
        )
    )
    duplicates = aggregate(
        files, ["feed", "digest"], first=earliest, copies=F.count("*")
    ).filter(F.col("copies") > 1)
    return (
        splittable_join(files, duplicates, ["feed", "digest"], "inner")
        .select(
            "file_name",
            "feed",
            "landed_at",
            "first.original_file",
            "first.original_landed_at",
        )
        .filter(F.col("file_name") != F.col("original_file"))
    )


def check_landing_zone(
    spark: SparkSession, landing: str, feeds: Feeds = LANDED_FEEDS
) -> DataFrame:
    """Report landing zone issues to review before ingestion. Supports files of any size, compressed or not.

    Findings include feeds without files, files matching no feed, missing and extra columns, and duplicate files.
    """
    zone = LandingZone.scan(spark, landing, feeds)
    empty_feeds = [
        (name, "no files", None) for name in feeds if not zone.files(name).count
    ]
    findings = [
        create_local_df(
            spark, empty_feeds, "file_name string, finding string, detail string"
        )
    ]
    file_name = F.substr(
        SOURCE_FILE, F.lit(len(qualify_path(spark, landing)) + 2)
    ).alias("file_name")
    findings.append(
        project(zone.unclaimed().listing, file_name, finding=F.lit("unknown feed"))
    )
    findings.append(
        project(
            zone.listing.filter("skipped"),
            file_name,
            finding=F.lit("unfinished upload"),
        )
    )
    for feed_name, feed in feeds.items():
        if (
            zone.files(feed_name).count
            and (headers := feed.headers(zone.files(feed_name))) is not None
        ):
            checks = {
                "missing column": feed.missing_columns("names"),
                "extra column": feed.extra_columns("names"),
            }
            drift_df = project(headers, file_name, **checks).unpivot(
                "file_name", None, "finding", "names"
            )
            findings.append(
                project(drift_df, "file_name", "finding", detail=F.explode("names"))
            )

    nonempty_files = FileSet.of(zone.listing.filter("size > 0"))
    paths = nonempty_files.deal(nonempty_files.listing.select(SOURCE_FILE))
    digests = map_partitions(paths, _hash_files, f"{SOURCE_FILE} string, digest binary")
    duplicates = _find_duplicate_files(
        nonempty_files.listing.join(digests, SOURCE_FILE).select(
            file_name, "feed", "landed_at", "digest"
        )
    )
    findings.append(
        project(
            duplicates, "file_name", finding=F.lit("copy of"), detail="original_file"
        )
    )
    return union_all(findings, fill_missing=True)


def _hash_files(paths: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for (path,) in iter_batch_rows(paths):
        with open_text(path) as stream:
            yield [path], [hashlib.file_digest(stream, "sha256").digest()]
