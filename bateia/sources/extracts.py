"""Readers for a directory of raw extracts: one Parquet file or directory per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from bateia.sources.schemas import FEED_SCHEMAS, raw_schema
from bateia.storage import files


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract, applying the declared schema if it is a raw table."""
    reader = spark.read.schema(raw_schema(name)) if name in FEED_SCHEMAS else spark.read
    return reader.parquet(files.escape_glob(f"{folder}/{name}.parquet"))


def stream_extract(reader: DataStreamReader, folder: str, name: str) -> DataFrame:
    """Read a raw table as a stream that processes each file once."""
    # Spark's streaming file source requires a literal path to be a directory. A glob can also match a file.
    return reader.schema(raw_schema(name)).parquet(
        f"{files.escape_glob(folder)}/{{{name}.parquet}}"
    )
