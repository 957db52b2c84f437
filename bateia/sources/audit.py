"""Audit columns that record each row's ingestion time and source file. Their names start with '_'."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.functions.columns import ColumnOrName
from bateia.functions.times import to_utc_timestamp_ntz
from bateia.operators.shape import get_leaf_field_names
from bateia.sources.schemas import LOADED_AT, SOURCE_FILE


def input_file_path() -> Column:
    """Return the URL-decoded path of each row's input file."""
    path = F.col("_metadata.file_path")
    return F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)


def file_name(path: ColumnOrName = SOURCE_FILE) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def is_hidden_from_spark(path: ColumnOrName) -> Column:
    """Check whether any component of a relative path starts with '_' or '.'. Spark's readers skip such paths."""
    return F.rlike(path, F.lit(r"(?:\A|/)[._]"))


def with_ingestion_metadata(df: DataFrame, source: str | None = None) -> DataFrame:
    """Append the ingestion timestamp and source file as the last columns, reusing either if already present.

    The source file defaults to the file being scanned. Passing `source` overrides it, even if already present.
    """
    existing_columns = df.columns
    loaded_at = (
        F.col(LOADED_AT)
        if LOADED_AT in existing_columns
        else to_utc_timestamp_ntz(F.current_timestamp())
    )
    if source is not None:
        source_file = F.lit(source)
    else:
        source_file = (
            F.col(SOURCE_FILE) if SOURCE_FILE in existing_columns else input_file_path()
        )
    with_audit = df.withColumn(
        "_audit", F.struct(loaded_at.alias(LOADED_AT), source_file.alias(SOURCE_FILE))
    )
    return (
        with_audit.drop(LOADED_AT, SOURCE_FILE).select("*", "_audit.*").drop("_audit")
    )


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the audit columns, keeping only business columns."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))


def business_fields(df: DataFrame) -> list[str]:
    """Return the dotted paths of all non-audit leaf fields, including those nested in structs."""
    return [
        name for name in get_leaf_field_names(df.schema) if not name.startswith("_")
    ]
