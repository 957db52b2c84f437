"""Tests for table storage: schema enforcement, atomic publishing, upserts, and checkpoint storage."""

from contextlib import suppress
from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from bateia.operators.shape import create_local_df
from bateia.storage import files
from bateia.storage.publishing import MissingTableError, SchemaChangeError, Version
from bateia.storage.scratch import (
    keeping_only_last,
    materialize,
    materialized,
    get_checkpoint_dir,
)
from bateia.storage.tables import Table
from bateia.storage.warehouse import Layer
from tests.support import SimulatedCrash, collect_sorted_rows, settings


@pytest.fixture
def frame(spark):
    return lambda *rows, columns="key string, n int": create_local_df(
        spark, rows, columns
    )


def read_stored_rows(table) -> list[tuple]:
    """Return a table's sorted rows, asserting that a direct read and a catalog read agree."""
    direct_df = table.read()
    assert collect_sorted_rows(
        table.spark.table(table.namespace.qualify(table.name)), *direct_df.columns
    ) == collect_sorted_rows(direct_df)
    return collect_sorted_rows(direct_df)


def test_first_write_creates_schema_and_later_writes_overwrite_or_append(
    spark, warehouse, frame
):
    layer = warehouse.gold
    with pytest.raises(MissingTableError):
        layer.read_table("t")
    layer.write_table(frame(("a", 1)), "t")
    layer.write_table(frame((2, "b"), columns="n int, key string"), "t", mode="append")
    assert read_stored_rows(layer.table("t")) == [("a", 1), ("b", 2)]
    layer.write_table(frame(("c", 3)), "t")
    assert read_stored_rows(layer.table("t")) == [("c", 3)]
    assert (
        [table.name for table in spark.catalog.listTables(layer.schema)]
        == layer.table_names()
        == ["t"]
    )


@pytest.mark.parametrize("columns", ["key string, n bigint", "key string, m int"])
def test_schema_change_is_rejected_unless_evolution_is_enabled(
    warehouse, frame, columns
):
    layer = warehouse.gold
    changed_df = frame(("b", 2), columns=columns)
    layer.write_table(frame(("a", 1)), "t")
    for mode in ("overwrite", "append"):
        with pytest.raises(SchemaChangeError, match="n$"):
            layer.write_table(changed_df, "t", mode)
    assert read_stored_rows(layer.table("t")) == [("a", 1)]
    assert (
        layer.write_table(changed_df, "t", evolve_schema=True).dtypes
        == changed_df.dtypes
    )
    assert read_stored_rows(layer.table("t")) == [("b", 2)]


def test_failed_or_unpublished_write_preserves_current_version(spark, warehouse, frame):
    table = warehouse.gold.table("t")
    table.replace(frame(("a", 1)))
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            spark.range(4).selectExpr(
                "string(raise_error('lost executor')) AS key", "1 AS n"
            )
        )
    assert collect_sorted_rows(table.stage(frame(("b", 2))).rows) == [("b", 2)]
    assert read_stored_rows(table) == [("a", 1)]


def test_overwriting_table_from_itself_retains_old_files_for_active_readers(
    warehouse, frame
):
    table = warehouse.gold.table("t")
    old_df = table.replace(frame(("a", 1)))
    table.replace(old_df.withColumn("n", F.col("n") + 1))
    assert (collect_sorted_rows(old_df), read_stored_rows(table)) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert [Path(path).name for path in table.unused_paths()] == [
        Path(old_df.inputFiles()[0]).parent.name
    ]


@pytest.mark.parametrize("faults", [(None, "late"), (None, None), ("late", "")])
def test_stage_screened_stages_valid_rows_and_returns_rejected_rows(
    warehouse, frame, faults
):
    table = warehouse.gold.table("t")
    rows = list(zip("ab", faults))
    staged_write, rejected_df = table.stage_screened(
        frame(*rows, columns="key string, fault string"), "fault"
    )
    assert collect_sorted_rows(rejected_df) == [
        row for row in rows if row[1] is not None
    ]
    assert not table.exists()
    table.publish(staged_write)
    assert read_stored_rows(table) == [
        (key,) for key, reject_reason in rows if reject_reason is None
    ]
    assert warehouse.unused_paths() == []


def test_table_can_alternate_between_overwrite_and_upsert(spark, warehouse, frame):
    table = warehouse.gold.table("t", keys=["key"])
    table.replace(frame(("a", 1), ("b", 2)))
    table.apply(frame(("b", 3, "new"), columns="key string, n int, _note string"))
    assert read_stored_rows(table) == [("a", 1, None), ("b", 3, "new")]
    table.replace(frame(("c", 4)))
    assert read_stored_rows(table) == [("c", 4)]
    assert len(spark.catalog.listTables(warehouse.gold.parts.schema)) == 1


@pytest.mark.parametrize("columns", ["key string, n int", "key string, m bigint"])
def test_crash_during_publish_never_exposes_uncommitted_rows_or_drops_table(
    spark, warehouse, frame, columns
):
    def inject_crash(func):
        def wrapper(*args, **kwargs):
            if next(steps_left) <= 0:
                raise SimulatedCrash
            return func(*args, **kwargs)

        return wrapper

    for steps_before_crash in count():
        table, steps_left = warehouse.gold.table(f"t{steps_before_crash}"), count(
            steps_before_crash, -1
        )
        table.replace(frame(("old", 1)))
        staged_write = table.stage(
            frame(("new", 2), columns=columns), evolve_schema=True
        )
        with patch.object(spark, "sql", inject_crash(spark.sql)), patch.object(
            Version, "write", inject_crash(Version.write)
        ):
            with suppress(SimulatedCrash):
                table.publish(staged_write)
                break
        assert collect_sorted_rows(spark.table(warehouse.gold.qualify(table.name))) in (
            [("old", 1)],
            collect_sorted_rows(table.read()),
        )
        table.register()
        assert read_stored_rows(table) == (
            [("new", 2)] if steps_before_crash else [("old", 1)]
        )
    assert steps_before_crash > 3


def test_truncated_version_file_keeps_last_version_and_writes_never_list_directories(
    warehouse, frame
):
    table = warehouse.gold.table("t")
    with patch.object(
        files, "list_names", side_effect=AssertionError("a batch has listed a folder")
    ):
        for n in range(3):
            table.apply(frame(("a", n)))
    version_file = Path(table.folder.removeprefix("file:"), "_version.0.json")
    version_file.write_bytes(version_file.read_bytes()[:20])
    assert read_stored_rows(table) == [("a", 0), ("a", 1), ("a", 2)]
    table.apply(frame(("a", 3)))
    assert len(read_stored_rows(table)) == 4


def test_concurrent_write_conflict_rejects_stale_writer(warehouse, frame):
    table = warehouse.gold.table("t")
    stale_write = table.stage(frame(("slow", 1)))
    table.replace(frame(("fast", 1)))
    with pytest.raises(FileExistsError):
        table.publish(stale_write)
    assert read_stored_rows(table) == [("fast", 1)]


def test_managed_table_not_owned_by_warehouse_is_never_dropped(spark, warehouse, frame):
    warehouse.gold.create()
    frame(("theirs", 1)).write.saveAsTable(warehouse.gold.qualify("t"))
    with pytest.raises(ValueError, match="not a table of this warehouse"):
        warehouse.gold.write_table(frame(("ours", 1)), "t")
    assert spark.catalog.getTable(warehouse.gold.qualify("t")).tableType == "MANAGED"
    assert collect_sorted_rows(spark.table(warehouse.gold.qualify("t"))) == [
        ("theirs", 1)
    ]


@pytest.mark.parametrize("max_parts", [2, 8])
def test_single_partition_can_be_overwritten_added_or_emptied(
    warehouse, frame, max_parts
):
    january, april, july = (date(2025, month, 1) for month in (1, 4, 7))
    table = Table(warehouse.gold, "t", max_parts=max_parts)
    columns = "quarter date, n int"
    table.replace(
        frame((january, 1), (april, 2), (None, 3), columns=columns),
        partition_by="quarter",
    )
    table.apply(frame((april, 20), columns=columns), replacing=f"quarter = '{april}'")
    assert read_stored_rows(table) == [(None, 3), (january, 1), (april, 20)]
    table.apply(frame((july, 70), columns=columns), replacing=f"quarter = '{july}'")
    table.apply(frame(columns=columns), replacing=f"quarter = '{january}'")
    assert read_stored_rows(table) == [(None, 3), (april, 20), (july, 70)]


def test_overwriting_upserted_row_does_not_restore_previous_version(warehouse, frame):
    table = warehouse.gold.table("t", keys=["key"])
    table.replace(frame(("a", 1)))
    table.apply(frame(("a", 10)))
    warehouse.gold.table("t").apply(frame(("a", 11)), replacing="n >= 10")
    assert read_stored_rows(table) == [("a", 11)]


def test_table_can_be_published_to_layer_with_different_file_format(
    spark, warehouse, frame
):
    target = Layer(
        spark, warehouse.gold.schema, warehouse.gold.folder, file_format="orc"
    )
    warehouse.refined.write_table(frame(("a", 1)), "t")
    assert warehouse.refined.publish_table("t", target).inputFiles()[0].endswith(".orc")
    assert (
        read_stored_rows(target.table("t"))
        == read_stored_rows(warehouse.refined.table("t"))
        == [("a", 1)]
    )


def test_register_restores_stored_tables_in_empty_catalog(spark, warehouse, frame):
    snapshot_table = warehouse.gold.table("plain")
    incremental_table = Table(warehouse.gold, "growing", keys=["key"])
    snapshot_table.replace(frame(("a", 1)))
    for n in (1, 2):
        incremental_table.apply(frame(("a", n)))
    for object_type, namespace in (
        ("VIEW", warehouse.gold),
        ("TABLE", warehouse.gold.parts),
    ):
        for entry in spark.catalog.listTables(namespace.schema):
            spark.sql(f"DROP {object_type} {namespace.qualify(entry.name)}")
    warehouse.register()
    assert (
        read_stored_rows(snapshot_table),
        read_stored_rows(warehouse.gold.table("growing")),
    ) == ([("a", 1)], [("a", 2)])


@pytest.mark.parametrize("max_parts", [2, 16])
def test_upsert_replaces_all_rows_with_matching_keys_and_appends_null_keys(
    warehouse, frame, max_parts
):
    table = Table(warehouse.gold, "t", keys=["key"], max_parts=max_parts)
    table.apply(frame(("a", 1), ("a", 2), ("b", 3), (None, 4)), {"left": 1})
    table.apply(frame(("a", 5), (None, 4)), {"right": 2})
    table.apply(frame(("c", 6), ("c", 6)), {"left": 3})
    assert read_stored_rows(table) == [
        (None, 4),
        (None, 4),
        ("a", 5),
        ("b", 3),
        ("c", 6),
        ("c", 6),
    ]
    assert table.progress() == {"left": 3, "right": 2}


def test_small_upserts_keep_highest_precedence_row_without_rewriting_base_files(
    spark, warehouse, frame
):
    table = Table(warehouse.gold, "t", keys=["key"], precedence=["n"], max_parts=2)
    filler_df = spark.range(20_000).select(
        F.md5(F.col("id").cast("string")).alias("key"), F.lit(0).alias("n")
    )
    table.apply(filler_df.unionByName(frame(("a", 5), ("b", None), ("c", 7))))
    base_files = set(table.read().inputFiles())
    for batch in (
        [("a", 3), ("b", 1), ("c", 7)],
        [("a", None), ("b", 2)],
        [("a", 4), ("b", 1), ("d", None)],
    ):
        table.apply(frame(*batch))
    assert [row for row in read_stored_rows(table) if row[1] != 0] == [
        ("a", 5),
        ("b", 2),
        ("c", 7),
        ("d", None),
    ]
    assert base_files < set(table.read().inputFiles())
    assert len(table.version().parts) == 2


def test_tables_remain_usable_after_deleting_unused_paths(spark, warehouse, frame):
    snapshot_table = warehouse.gold.table("plain")
    incremental_table = Table(warehouse.gold, "growing", keys=["key"], max_parts=2)
    for n in range(4):
        snapshot_table.replace(frame(("a", n)))
        incremental_table.apply(frame(("a", n), (str(n), n)))
        for path in warehouse.unused_paths():
            fs, hadoop_path = files.locate(spark, path)
            fs.delete(hadoop_path, True)
    assert read_stored_rows(snapshot_table) == [("a", 3)]
    assert read_stored_rows(incremental_table) == [
        ("0", 0),
        ("1", 1),
        ("2", 2),
        ("3", 3),
        ("a", 3),
    ]


def test_materialized_data_is_written_to_configured_checkpoint_dir(
    spark, tmp_path, frame
):
    (tmp_path / "someone-elses").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with materialized(spark, frame(("a", 1))) as df:
                assert collect_sorted_rows(df) == [("a", 1)]
            assert not list(tmp_path.rglob("*.parquet"))
            assert str(tmp_path) in materialize(frame(("a", 1))).inputFiles()[0]
    assert (tmp_path / "someone-elses").exists()


def test_nested_cleanup_scopes_retain_only_last_materialized_result(spark, frame):
    with keeping_only_last(spark):
        with keeping_only_last(spark):
            first_df = materialize(frame(("a", 1)))
            second_df = materialize(first_df)
        last_df = materialize(second_df)
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (first_df, second_df, last_df)
    ] == [False, False, True]
    assert collect_sorted_rows(last_df) == [("a", 1)]


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
