"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from bateia.sources.schemas import FEED_SCHEMAS, LOADED_AT, SOURCE_FILE, raw_schema
from bateia.storage.publishing import Version
from bateia.storage.tables import Table

SCHEMAS = {
    **{name: to_arrow_schema(raw_schema(name)) for name in FEED_SCHEMAS},
    "crm_workbook": pa.schema(
        [
            ("sheet_row", pa.int64()),
            *to_arrow_schema(FEED_SCHEMAS["crm_customers"]),
            ("data_cadastro", pa.date32()),
            ("limite_credito", pa.decimal128(12, 2)),
        ]
    ),
    "landing_files": pa.schema(
        {
            "file_name": pa.string(),
            "feed": pa.string(),
            "landed_at": pa.timestamp("us"),
            "content": pa.string(),
        }
    ),
}
_AUDIT_DEFAULTS = {LOADED_AT: datetime(2025, 1, 1), SOURCE_FILE: "landing/test"}


def append_extract_file(folder: Path | str, name: str, rows: Sequence[Mapping]) -> None:
    """Append a Parquet file to an extract. Omitted columns are null, except audit columns, which get defaults."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [{**_AUDIT_DEFAULTS, **row} for row in rows], SCHEMAS[name]
    )
    pq.write_table(
        arrow_table, table_dir / f"load-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_extracts(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all extracts, using an empty table for any that is not provided."""
    for name in SCHEMAS:
        append_extract_file(folder, name, tables.get(name, []))
    return str(folder)


def write_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write each file to its relative path under `folder`, without newline translation."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def run_sql(statement: str, folder: Path | str) -> pa.Table:
    """Run DuckDB SQL over a folder of extracts."""
    with duckdb.connect() as connection:
        for path in (
            path for path in Path(folder).glob("*.parquet") if path.stem in statement
        ):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def sort_rows(rows: Sequence[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Doubles only break ties, since they may differ slightly."""

    def sort_key(row: Sequence) -> list:
        exact_key = [
            (False, "") if isinstance(value, float | None) else (True, value)
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_rows(df.select(*columns or "*").collect())


def assert_tables_equal(
    actual_df: DataFrame, expected: pa.Table, label: str = ""
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], label
    assert (
        actual.num_rows == expected.num_rows
    ), f"{label}: {actual.num_rows} rows, expected {expected.num_rows}"
    sorted_tables = [
        sort_rows(list(zip(*table.to_pydict().values())))
        for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{label}: {actual_row} != {expected_row}"


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override the Spark session configuration for the duration of a `with` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def shuffled_rows_by_task(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle read row count of each task run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = status_store.taskList(stage, 0, 10_000)
        metrics = (tasks.apply(index).taskMetrics() for index in range(tasks.size()))
        counts += [
            option.get().shuffleReadMetrics().recordsRead()
            for option in metrics
            if option.isDefined()
        ]


def count_written_rows(table: Table) -> int:
    """Count the rows in all of a table's Parquet files, including those outside the current version."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table.folder.removeprefix("file:")).rglob("*.parquet")
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_after_publishing(name: str | None = None) -> Iterator[None]:
    """Raise `SimulatedCrash` right after a new version of the named table (any table by default) is published."""
    original_publish = Table._switch_to

    def publish_and_crash(table: Table, version: Version) -> None:
        original_publish(table, version)
        if name in (None, table.name):
            raise SimulatedCrash(f"stopped after {table.name}")

    with patch.object(Table, "_switch_to", publish_and_crash):
        yield
