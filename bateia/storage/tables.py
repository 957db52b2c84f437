"""Versioned tables with atomic overwrites, appends and upserts.

Each table is registered in the Spark catalog as a view over its data directories. The view is updated only
after the version is committed, so SQL readers never see rows that a restarted job would not find.
"""

import dataclasses
import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bateia.functions.columns import sql_name, quote_identifiers, sql_text
from bateia.operators.joins import drop_orphans, build_join_condition
from bateia.storage import files
from bateia.storage.publishing import (
    MissingTableError,
    Namespace,
    Part,
    Progress,
    SchemaChangeError,
    Version,
)
from bateia.storage.scratch import materialized

# Compaction rewrites the base part once the incremental parts reach this fraction of its size.
_BASE_REWRITE_THRESHOLD = 0.25


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    rows: DataFrame
    version: Version


class Table:
    """A directory-backed table that supports one writer at a time.

    Without `keys`, batches are appended. With `keys`, they are upserted: a batch's rows replace all existing
    rows with the same key, and rows with a null key are always appended. If `precedence` is also set, a batch
    must have one row per key, and the row ranking highest on those columns is kept regardless of arrival order.
    Data files are sorted by `cluster_by`. Audit columns (prefixed with '_') may differ between writes.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        keys: Sequence[str] = (),
        precedence: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        max_parts: int = 8,
    ):
        self.namespace = namespace
        self.spark = namespace.spark
        self.name = name
        self.folder = f"{namespace.folder}/{name}"
        self._upserts = (
            {"keys": list(keys), "precedence": list(precedence)} if keys else {}
        )
        self._cluster_by = list(cluster_by)
        self._max_parts = max_parts

    def version(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return Version.read(self.spark, self.folder)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() is not None

    def progress(self) -> Progress:
        """Return the per-input progress committed with the current version."""
        return version.progress if (version := self.version()) else {}

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later commits."""
        return self._read(self._published())

    def replace(
        self,
        rows: DataFrame,
        evolve_schema: bool = False,
        partition_by: str | None = None,
        progress: Progress | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table and return the written rows. Creates the catalog schema if needed."""
        return self.publish(self.stage(rows, evolve_schema, partition_by), progress)

    def stage(
        self,
        rows: DataFrame,
        evolve_schema: bool = False,
        partition_by: str | None = None,
    ) -> StagedWrite:
        """Write the next version without committing it. Schema changes require `evolve_schema`."""
        previous = self.version()
        rows = rows if evolve_schema else self._conform(rows, previous)
        return self._draft(
            rows, self._write(rows, self.namespace.file_format, partition_by), previous
        )

    def stage_screened(
        self, rows: DataFrame, error_col: str, evolve_schema: bool = False
    ) -> tuple[StagedWrite, DataFrame]:
        """Stage rows where `error_col` is null, dropping that column. Return the staged write and the invalid rows.

        A single partitioned write splits valid from invalid rows, so the input is computed only once.
        """
        previous = self.version()
        file_format = self.namespace.file_format
        conformed_df = self._conform(
            rows.drop(error_col), None if evolve_schema else previous
        )
        status = F.when(F.col(error_col).isNull(), "sound").otherwise("faulty")
        parent_part = self._write(
            rows.withColumn("screening", status), file_format, "screening"
        )
        valid_part, invalid_part = (
            Part(f"{parent_part.folder}/screening={name}")
            for name in ("sound", "faulty")
        )
        for part in (valid_part, invalid_part):
            files.make_folder(self.spark, self._path(part))
        return (
            self._draft(conformed_df, valid_part, previous),
            self._draft(rows, invalid_part, previous).rows,
        )

    def publish(
        self, staged: StagedWrite, progress: Progress | None = None
    ) -> DataFrame:
        """Commit a staged version and return its rows."""
        self._switch_to(
            dataclasses.replace(staged.version, progress=dict(progress or {}))
        )
        return staged.rows

    def apply(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        replacing: str | None = None,
    ) -> DataFrame:
        """Atomically commit a batch with its `progress`, and return the written batch.

        If `replacing` is given, existing rows that match this SQL predicate are replaced by the batch.
        """
        previous = self.version()
        version = previous or Version(
            0, self.namespace.file_format, rows.schema.jsonValue(), []
        )
        new_fields = [
            field for field in rows.schema if field.name not in version.schema.names
        ]
        written_part = self._write(self._conform(rows, previous), version.file_format)
        part = Part(
            written_part.folder,
            replaces_keys=bool(self._upserts),
            replaces_where=replacing,
        )
        schema_json = StructType([*version.schema, *new_fields]).jsonValue()
        version = self._after(
            version,
            progress,
            columns=schema_json,
            parts=[*version.parts, part],
            **self._upserts,
        )
        self._switch_to(
            self._fold(version) if len(version.parts) > self._max_parts else version
        )
        return self._scan(version, part)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> DataFrame:
        """Union `rows` with the same columns of existing rows sharing their keys, apply `merge_fn`, and upsert."""
        if not self.exists():
            return self.apply(merge_fn(rows), progress)
        # Materialize so Spark knows the batch size and can broadcast a small batch instead of shuffling the table.
        with materialized(self.spark, rows) as batch_df:
            existing_df = drop_orphans(
                self.read().select(*batch_df.columns), batch_df, self._upserts["keys"]
            )
            return self.apply(merge_fn(batch_df.unionByName(existing_df)), progress)

    def note(self, progress: Progress) -> None:
        """Commit `progress` without changing any data."""
        self._after(self._published(), progress).write(self.spark, self.folder)

    def register(self) -> None:
        """Create or refresh the session's catalog entries for the current version."""
        version = self._published()
        self.namespace.parts.create()
        part_tables = self._entries(version)
        for part_table, part in zip(part_tables, version.parts):
            partition_clause = (
                f"PARTITIONED BY ({sql_name(part.partition_by)})"
                if part.partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {part_table} ({version.schema.toDDL()}) "
                f"USING {version.file_format} {partition_clause} LOCATION {sql_text(self._path(part))}"
            )
            if part.partition_by:
                self.spark.catalog.recoverPartitions(part_table)
        self.namespace.define_view(self.name, _current_rows_query(version, part_tables))

    def unused_paths(self) -> list[str]:
        """List data directories of superseded or uncommitted versions. Deleting them is left to a separate cleanup."""
        in_use = {part.folder.partition("/")[0] for part in self._published().parts}
        names = files.list_names(self.spark, f"{self.folder}/data")
        return [self._path(Part(name)) for name in names if name not in in_use]

    def _published(self) -> Version:
        version = self.version()
        if version is None:
            raise MissingTableError(
                f"{self.name} has not been built in {self.namespace.folder}"
            )
        return version

    def _after(
        self, version: Version, progress: Progress | None, **changes: object
    ) -> Version:
        merged_progress = {**version.progress, **(progress or {})}
        return dataclasses.replace(
            version, number=version.number + 1, progress=merged_progress, **changes
        )

    def _switch_to(self, version: Version) -> None:
        previous = self.version()
        name = self.namespace.qualify(self.name)
        if version.number != (previous.number + 1 if previous else 1):
            raise FileExistsError(
                f"{self.name} was written by another job in the meantime"
            )
        if (
            self.namespace.is_registered(self.name)
            and self.spark.catalog.getTable(name).tableType != "VIEW"
        ):
            raise ValueError(
                f"{name} already exists and is not a table of this warehouse"
            )
        version.write(self.spark, self.folder)
        self.register()
        for stale_table in set(self._entries(previous or version)) - set(
            self._entries(version)
        ):
            self.spark.sql(f"DROP TABLE IF EXISTS {stale_table}")

    def _entries(self, version: Version) -> list[str]:
        digests = (
            hashlib.sha256(f"{part.folder}{version.schema.names}".encode())
            for part in version.parts
        )
        return [
            self.namespace.parts.qualify(f"{self.name}_{digest.hexdigest()[:12]}")
            for digest in digests
        ]

    def _conform(self, rows: DataFrame, version: Version | None) -> DataFrame:
        """Validate column names and types against the table schema, and reorder the columns to match."""
        if version is None:
            return rows
        expected = {
            field.name: field.dataType.simpleString() for field in version.schema
        }
        actual = dict(rows.dtypes)
        optional_cols = {
            name for name in expected.keys() ^ actual.keys() if name.startswith("_")
        }
        if mismatched_cols := sorted(
            {name for name, _ in expected.items() ^ actual.items()} - optional_cols
        ):
            raise SchemaChangeError(
                f"{self.name} would change in {', '.join(mismatched_cols)}"
            )
        return rows.select(
            *(sql_name(name) for name in expected | actual if name in actual)
        )

    def _path(self, part: Part) -> str:
        return f"{self.folder}/data/{part.folder}"

    def _write(
        self, rows: DataFrame, file_format: str, partition_by: str | None = None
    ) -> Part:
        part = Part(uuid4().hex, partition_by)
        rows = (
            rows.sortWithinPartitions(*self._cluster_by) if self._cluster_by else rows
        )
        rows.write.save(self._path(part), file_format, partitionBy=partition_by)
        return part

    def _draft(
        self, rows: DataFrame, part: Part, previous: Version | None
    ) -> StagedWrite:
        version_number = previous.number + 1 if previous else 1
        version = Version(
            version_number, self.namespace.file_format, rows.schema.jsonValue(), [part]
        )
        return StagedWrite(self._read(version), version)

    def _scan(self, version: Version, part: Part) -> DataFrame:
        df = self.spark.read.load(
            files.escape_glob(self._path(part)), version.file_format, version.schema
        )
        return (
            df.select(*map(sql_name, version.schema.names)) if part.partition_by else df
        )

    def _read(self, version: Version) -> DataFrame:
        part_dfs = {
            f"part{i}": self._scan(version, part)
            for i, part in enumerate(version.parts)
        }
        if len(part_dfs) == 1:
            return part_dfs["part0"]
        return self.spark.sql(
            _current_rows_query(version, [f"{{{name}}}" for name in part_dfs]),
            **part_dfs,
        )

    def _fold(self, version: Version) -> Version:
        """Compact the incremental parts into one, including the base part if they are large or mix write modes."""
        base_size, *delta_sizes = [
            files.get_folder_size(self.spark, self._path(part))
            for part in version.parts
        ]
        modes = {
            (part.replaces_keys, part.replaces_where) for part in version.parts[1:]
        }
        retained = (
            version.parts[:1]
            if len(modes) == 1
            and sum(delta_sizes) < _BASE_REWRITE_THRESHOLD * base_size
            else []
        )
        first_part, *_ = to_compact = version.parts[len(retained) :]
        compacted_df = self._read(dataclasses.replace(version, parts=to_compact)).hint(
            "rebalance", *self._cluster_by
        )
        folder = self._write(
            compacted_df, version.file_format, first_part.partition_by
        ).folder
        return dataclasses.replace(
            version, parts=[*retained, dataclasses.replace(first_part, folder=folder)]
        )


def _current_rows_query(version: Version, relations: Sequence[str]) -> str:
    """Build the merge-on-read SQL for a version's current rows, given one relation name per part."""
    if len(relations) == 1:
        return f"SELECT {quote_identifiers(version.schema.names)} FROM {relations[0]}"
    columns = quote_identifiers(version.schema.names, "kept")
    keys = quote_identifiers(version.keys)
    selects = []
    for i, relation in enumerate(relations):
        replace_predicates = [
            f"({part.replaces_where})"
            for part in version.parts[i + 1 :]
            if part.replaces_where
        ]
        filtered_part = f"{relation} AS kept WHERE ({' OR '.join(replace_predicates) or 'false'}) IS NOT TRUE"
        selects.append(f"SELECT {columns}, {i} AS _part FROM {filtered_part}")
    all_parts = f"({' UNION ALL '.join(selects)}) AS kept"
    upsert_indices = [
        i for i, part in enumerate(version.parts) if i and part.replaces_keys
    ]
    key_selects = [
        f"SELECT {keys}, {i} AS _part FROM {relations[i]}" for i in upsert_indices
    ]
    if not key_selects:
        return f"SELECT {columns} FROM {all_parts}"
    latest_part_sql = f"SELECT {keys}, max(_part) AS _part FROM ({' UNION ALL '.join(key_selects)}) GROUP BY {keys}"
    changed_keys_join = f"({latest_part_sql}) AS changed ON {build_join_condition('kept', 'changed', version.keys)}"
    unchanged_sql = (
        f"SELECT {columns} FROM {all_parts} LEFT ANTI JOIN {changed_keys_join}"
    )
    if not version.precedence:
        return f"{unchanged_sql} AND changed._part > kept._part"
    return f"""{unchanged_sql}
        UNION ALL
        SELECT winner.* FROM (
            SELECT max_by(struct({columns}), struct({quote_identifiers(version.precedence)}, _part)) AS winner
            FROM {all_parts} LEFT SEMI JOIN {changed_keys_join}
            GROUP BY {keys}
        )"""
