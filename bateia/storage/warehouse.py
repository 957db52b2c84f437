"""The three warehouse layers: raw (as ingested), refined (cleaned) and gold (reporting)."""

import atexit
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import astuple, dataclass
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from bateia.storage import files
from bateia.storage.publishing import Namespace
from bateia.storage.scratch import new_scratch_path
from bateia.storage.tables import Table


@dataclass(frozen=True)
class LayerNames:
    """The catalog schema name of each layer, also used as its directory name."""

    raw: str = "raw"
    refined: str = "refined"
    gold: str = "gold"


class Layer(Namespace):
    """The tables and views of one layer."""

    def table(self, name: str, **options: Sequence[str]) -> Table:
        """Return a handle to the named table, which may not exist yet. `options` control how batches are written."""
        return Table(self, name, **options)

    def table_names(self) -> list[str]:
        """Return the names of the layer's committed tables."""
        return [
            name
            for name in files.list_names(self.spark, self.folder)
            if self.table(name).exists()
        ]

    def read_table(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def write_table(
        self,
        df: DataFrame,
        name: str,
        mode: str = "overwrite",
        evolve_schema: bool = False,
    ) -> DataFrame:
        """Overwrite or append to a table, and return its contents.

        A mismatch in column names or types raises `SchemaChangeError` and leaves the table
        unchanged, unless overwriting with `evolve_schema` enabled.
        """
        if mode == "overwrite":
            return self.table(name).replace(df, evolve_schema)
        if mode == "append" and not evolve_schema:
            self.table(name).apply(df)
            return self.read_table(name)
        raise ValueError("mode must be 'overwrite', or 'append' without evolve_schema")

    def publish_table(
        self, name: str, target: "Layer", target_name: str | None = None
    ) -> DataFrame:
        """Copy a table unchanged into another layer, and return the copy's rows."""
        return target.write_table(
            self.read_table(name), target_name or name, evolve_schema=True
        )


class Warehouse:
    """A root directory on shared storage with one subdirectory and one catalog schema per layer."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        names: LayerNames = LayerNames(),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.layers = [
            Layer(spark, name, f"{self.root}/{name}", file_format)
            for name in astuple(names)
        ]
        self.raw, self.refined, self.gold = self.layers

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a temporary warehouse in the shared scratch directory. It is cleaned up on process exit."""
        prefix = f"trial_{uuid4().hex[:12]}"
        names = LayerNames(*(f"{prefix}_{name}" for name in astuple(LayerNames())))
        warehouse = cls(spark, new_scratch_path(spark), names)
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_trial_schemas, warehouse)
        return warehouse

    def create(self) -> None:
        """Create each layer's schema if it does not exist."""
        for layer in self.layers:
            layer.create()

    def register(self) -> None:
        """Register all tables in the catalog, refreshing any entries left stale by an interrupted job."""
        for table in self._tables():
            table.register()

    def unused_paths(self) -> list[str]:
        """List paths that no current version references. They are safe to delete once no job is using them."""
        return [path for table in self._tables() for path in table.unused_paths()]

    def _tables(self) -> list[Table]:
        return [
            layer.table(name) for layer in self.layers for name in layer.table_names()
        ]


def _drop_trial_schemas(warehouse: Warehouse) -> None:
    """Drop a temporary warehouse's schemas from a persistent metastore, unless the session has already stopped."""
    with suppress(Py4JError, PySparkException, OSError):
        for schema in (*warehouse.layers, *(layer.parts for layer in warehouse.layers)):
            warehouse.spark.sql(f"DROP SCHEMA IF EXISTS {schema.qualify()} CASCADE")
