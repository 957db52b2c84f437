"""Catalog namespaces and version metadata for published tables.

Overwriting a Parquet table in place leaves it empty while the job runs, and permanently if the job fails.
Jobs therefore write to a new directory and then commit it in a small manifest. The manifest also tracks
how much of the table's input has been processed, so an interrupted job can resume from that point.
"""

import json
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bateia.errors import BateiaError
from bateia.functions.columns import sql_name, sql_text
from bateia.storage import files

Progress = Mapping[str, Any]


class SchemaChangeError(BateiaError):
    """Raised when a write is rejected because its schema differs from the stored table's."""


class MissingTableError(BateiaError):
    """Raised when reading a table that has not been published yet."""


@dataclass(frozen=True)
class Namespace:
    """A catalog schema, optionally qualified as `catalog.schema`, and the directory that stores its tables."""

    spark: SparkSession
    schema: str
    folder: str
    file_format: str = "parquet"

    @property
    def parts(self) -> "Namespace":
        """The namespace of the external tables, one per data directory, that back this schema's tables."""
        return replace(
            self, schema=f"{self.schema}_parts", folder=f"{self.folder}/_parts"
        )

    def qualify(self, *names: str) -> str:
        """Return the fully qualified SQL name of the schema, or of an object in it."""
        return ".".join(sql_name(part) for part in (*self.schema.split("."), *names))

    def create(self) -> None:
        """Create the schema and its directory if they do not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.qualify()} LOCATION {sql_text(self.folder)}"
        )

    def is_registered(self, name: str) -> bool:
        """Check whether the table or view exists in this session's catalog."""
        return self.spark.catalog.tableExists(self.qualify(name))

    def define_view(self, name: str, query: str) -> None:
        """Create or alter a view. Replacing it instead would make it briefly unavailable."""
        self.create()
        self.spark.sql(
            f"{'ALTER' if self.is_registered(name) else 'CREATE'} VIEW {self.qualify(name)} AS {query}"
        )

    def create_view(self, name: str, query: str) -> DataFrame:
        """Define a named view and return it as a DataFrame."""
        self.define_view(name, query)
        return self.spark.table(self.qualify(name))


@dataclass(frozen=True)
class Part:
    """A data directory whose rows may replace earlier rows, matched either by key or by a SQL predicate."""

    folder: str
    partition_by: str | None = None
    replaces_keys: bool = False
    replaces_where: str | None = None


@dataclass(frozen=True)
class Version:
    """The manifest of a table version, listing its parts from oldest to newest."""

    number: int
    file_format: str
    columns: dict[str, Any]
    parts: list[Part]
    keys: list[str] = field(default_factory=list)
    precedence: list[str] = field(default_factory=list)
    progress: Progress = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The stored schema, with all fields nullable."""
        return StructType.fromJson(self.columns).toNullable()

    def write(self, spark: SparkSession, folder: str) -> None:
        """Commit this version, alternating between two files so a partial write leaves the previous version intact."""
        files.write_bytes(
            spark,
            f"{folder}/_version.{self.number % 2}.json",
            json.dumps(asdict(self)).encode(),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Version | None":
        """Return the latest fully written version, or None if there is none."""
        versions = []
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                manifest = json.loads(
                    files.read_bytes(spark, f"{folder}/_version.{slot}.json")
                )
                versions.append(
                    cls(
                        **manifest
                        | {"parts": [Part(**part) for part in manifest["parts"]]}
                    )
                )
        return max(versions, key=lambda version: version.number, default=None)
