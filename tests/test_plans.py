"""Test the physical plan properties that jobs need in order to scale to 1000x the data."""

import gzip
import random
import re
from datetime import date, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia import open_model
from bateia.jobs import JOBS
from bateia.operators.dedupe import dedupe
from bateia.operators.joins import attach_lookup, drop_orphans, find_orphans
from bateia.plans.build import tasks_sized_for
from bateia.session import run_concurrently
from bateia.sources.schemas import LOADED_AT
from bateia.storage.tables import Table
from bateia.streaming.ingest import stream_feed
from tests.support import (
    append_extract_file,
    settings,
    shuffled_rows_by_task,
    write_extracts,
    write_files,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Scale the thresholds down so that a few megabytes trigger the same behavior as terabytes.
LARGE_CLUSTER_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "join, hot_key",
    [(attach_lookup, 0), (attach_lookup, None), (drop_orphans, 0), (find_orphans, -1)],
)
def test_skewed_join_key_is_split_across_tasks(spark, join, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = spark.range(300_000, numPartitions=30).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )
    lookup_df = dedupe(
        spark.range(150_000).select(
            F.col("id").alias("key"), F.hash("id").alias("value")
        ),
        ["key"],
    )
    with settings(spark, LARGE_CLUSTER_CONF):
        joined_df = join(skewed_df, lookup_df, "key")
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max(F.hash(*joined_df.columns)))
            .collect()
        )
    assert max(size for _, size, _ in partition_stats) < 0.05 * sum(
        size for _, size, _ in partition_stats
    )


def test_deduplication_partially_aggregates_before_single_shuffle(spark, dirty):
    plan = get_physical_plan(open_model(spark, dirty).deliveries)
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_order_summary_shuffles_each_source_once(spark, dirty):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            get_physical_plan(JOBS["order_summary"](spark, dirty)).count("Exchange")
            == 3
        )


def test_report_scans_only_required_tables_and_columns(spark, dirty):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(JOBS["carrier_sla_report"](spark, dirty))
    assert "erp_order_headers" not in plan
    assert re.search(r"erp_order_items.*ReadSchema: struct<order_id:string>", plan)


def orders(spark, start: int, end: int) -> DataFrame:
    return spark.range(start, end).select(
        F.format_string("O%09d", "id").alias("key"), F.xxhash64("id").alias("n")
    )


@pytest.mark.parametrize("precedence", [[], ["n"]])
def test_merge_on_read_broadcasts_small_changes_without_shuffling_base(
    spark, warehouse, precedence
):
    table = Table(warehouse.gold, "t", ["key"], precedence)
    table.apply(orders(spark, 0, 200_000))
    table.apply(orders(spark, 199_990, 200_010))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        for df in (table.read(), spark.table(warehouse.gold.qualify("t"))):
            assert set(re.findall(r"\w+Join", get_physical_plan(df))) == {
                "BroadcastHashJoin"
            }
            assert df.count() == 200_010


@pytest.fixture(scope="module")
def hot_order(tmp_path_factory) -> str:
    """Skewed extracts: one order has a third of 90,000 items, all identical, an unknown seller and a header correction."""
    items = [
        {"order_id": f"O{n % 3 and n // 6}", "quantity": "1", "total_item": "2"}
        for n in range(90_000)
    ]
    headers = [
        {"order_id": f"O{n}", "seller_id": "V1" if n else "V9"} for n in range(15_000)
    ]
    headers.append(
        {"order_id": "O0", "seller_id": "V8", LOADED_AT: datetime(2025, 12, 24)}
    )
    folder = tmp_path_factory.mktemp("hot")
    return write_extracts(
        folder,
        erp_order_items=items,
        erp_order_headers=headers,
        sellers=[{"seller_id": "V1"}],
    )


@pytest.mark.parametrize("name, rows", [("incremental_fct_sales", 90_000)])
def test_no_task_exceeds_ten_percent_of_items_with_skewed_order(
    spark, hot_order, name, rows
):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, NO_BROADCAST_CONF | no_coalesce_conf), shuffled_rows_by_task(
        spark
    ) as rows_per_task:
        result = JOBS[name](spark, hot_order)
    assert result.count() == rows
    assert 0 < max(rows_per_task) <= 9_000


def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(spark, dirty):
    # Sliced windows broadcast one row per task, regardless of data size.
    sliced_reports = {"product_abc_classes", "seller_scorecard"}
    names = [name for name, job in JOBS.items() if ".reports." in job.__module__]
    with settings(spark, NO_BROADCAST_CONF):
        plans = run_concurrently(
            spark, lambda name: get_physical_plan(JOBS[name](spark, dirty)), names
        )
    for name, plan in zip(names, plans):
        assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan), name
        assert ("BroadcastExchange" in plan) == (name in sliced_reports), name


def test_incremental_load_does_not_shuffle_unchanged_orders(spark, tmp_path, warehouse):
    rows = [
        {"order_id": f"O{n}", "order_ref": f"O{n}", "seller_id": "V1"}
        for n in range(10_000)
    ]
    folder = write_extracts(
        tmp_path / "extracts",
        erp_order_items=rows,
        erp_order_headers=rows,
        deliveries=rows,
    )
    JOBS["incremental_fct_sales"](spark, folder, warehouse)
    corrections = [
        {"order_id": f" o{n}", "seller_id": "V2", LOADED_AT: datetime(2025, 12, 24)}
        for n in range(20)
    ]
    append_extract_file(folder, "erp_order_headers", corrections)
    with settings(spark, NO_BROADCAST_CONF), shuffled_rows_by_task(
        spark
    ) as rows_per_task:
        fact = JOBS["incremental_fct_sales"](spark, folder, warehouse)
    assert sum(rows_per_task) < 2_000
    assert dict(fact.groupBy("seller_id").count().collect()) == {"V1": 9_980, "V2": 20}


def test_stream_packs_small_files_into_few_tasks(spark, tmp_path, warehouse):
    file_count = spark.sparkContext.defaultParallelism * 50
    landing = write_files(
        tmp_path / "landing",
        {f"erp_order_items/{n}.csv": "order_id\nO1\n" for n in range(file_count)},
    )

    def get_next_task_id() -> int:
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().taskAttemptId())
            .first()
        )

    first_task_id = get_next_task_id()
    original_conf = spark.conf.getAll
    assert stream_feed(landing, warehouse, "erp_order_items").count() == file_count
    assert get_next_task_id() - first_task_id < file_count / 4
    assert spark.conf.getAll == original_conf


@pytest.fixture(scope="module")
def many_orders(tmp_path_factory) -> str:
    """Extracts with 10,000 orders of four items each."""
    items = [
        {"order_id": f"O{n // 4}", "product_code": f"P{n % 4}", "total_item": "2"}
        for n in range(40_000)
    ]
    deliveries = [{"order_ref": f"O{n}", "cost": "1.01"} for n in range(10_000)]
    return write_extracts(
        tmp_path_factory.mktemp("many"), erp_order_items=items, deliveries=deliveries
    )


def test_freight_allocation_scales_partitions_with_item_count(
    spark, many_orders, monkeypatch
):
    monkeypatch.setattr("bateia.operators.windows.TASK_ROWS", 400)
    with settings(spark, NO_BROADCAST_CONF):
        allocations = JOBS["freight_allocation"](spark, many_orders)
        partition_stats = (
            allocations.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("allocated_freight"))
            .collect()
        )
    assert max(size for _, size, _ in partition_stats) < 800
    assert sum(freight for *_, freight in partition_stats) == 10_100


def test_initial_incremental_build_skips_shuffle_for_order_filtering(
    spark, tmp_path, warehouse
):
    rows = [{"order_id": f"O{n}", "order_ref": f"O{n}"} for n in range(10_000)]
    folder = write_extracts(
        tmp_path / "extracts",
        erp_order_items=rows,
        erp_order_headers=rows,
        deliveries=rows,
    )
    with settings(spark, NO_BROADCAST_CONF), shuffled_rows_by_task(
        spark
    ) as rows_per_task:
        fact = JOBS["incremental_fct_sales"](spark, folder, warehouse)
    # Shuffled rows per order: three for load dates, three for the header and delivery, and two for the item join.
    assert sum(rows_per_task) < 8.1 * len(rows)
    assert fact.count() == len(rows)


def test_data_dictionary_reads_view_in_small_tasks_despite_key_skew(
    spark, tmp_path, monkeypatch
):
    # A third of the items share one product, and half of all items have no seller or order date.
    items = [
        {
            "order_id": f"O{n // 4}",
            "product_code": f"P{n % 3 and n}",
            "total_item": f"{n}",
        }
        for n in range(12_000)
    ]
    headers = [
        {"order_id": f"O{n}", "seller_id": f"V{n % 100}", "order_date": "2025-01-02"}
        for n in range(1_500)
    ]
    products = [{"product": {"product_id": "P0", "name": "Balde"}}]
    tables = {
        "erp_order_items": items,
        "erp_order_headers": headers,
        "product_dump": products,
    }
    folder = write_extracts(tmp_path, **tables, sellers=[{"seller_id": "V1"}])
    monkeypatch.setattr("bateia.plans.build.TASK_ITEMS", 120)
    monkeypatch.setattr("bateia.plans.build._TASK_BYTES", 16 << 10)
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"
    }
    with settings(
        spark, NO_BROADCAST_CONF | small_partition_conf
    ), shuffled_rows_by_task(spark) as rows_per_task:
        dictionary_df = JOBS["gold_data_dictionary"](spark, folder)
    assert 0 < max(rows_per_task) < 2_000
    column_stats = {
        row.column_name: row
        for row in dictionary_df.where("table_name = 'analytics_master_view'").collect()
    }
    assert {row.row_count for row in column_stats.values()} == {12_000}
    assert [
        column_stats[name].filled_rows for name in ("order_id", "year", "product_name")
    ] == [12_000, 6_000, 4_000]


@pytest.mark.parametrize("given, used", [("128m", 16 << 20), ("1m", 1 << 20)])
def test_large_input_split_size_does_not_exceed_session_limit(spark, given, used):
    key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {key: given}):
        original_conf = spark.conf.getAll
        with tasks_sized_for(spark, 10**9):
            assert spark.conf.get(key) == str(used)
        assert spark.conf.getAll == original_conf


def test_load_withdrawal_does_not_shuffle_raw_rows_of_unaffected_orders(
    spark, tmp_path, warehouse
):
    rows = [{"order_id": f"O{n}", "order_ref": f"O{n}"} for n in range(10_000)]
    items = [*rows, {"order_id": "O1", LOADED_AT: datetime(2025, 6, 3)}]
    folder = write_extracts(
        tmp_path / "extracts",
        erp_order_items=items,
        erp_order_headers=rows,
        deliveries=rows,
    )
    JOBS["withdraw_faulty_loads"](
        spark, folder, warehouse, date(2020, 1, 1), date(2020, 1, 1)
    )
    with settings(spark, NO_BROADCAST_CONF), shuffled_rows_by_task(
        spark
    ) as rows_per_task:
        affected_orders = JOBS["withdraw_faulty_loads"](spark, folder, warehouse)
    # The only shuffles come from copying the three derived tables.
    assert sum(rows_per_task) < 3.1 * len(rows)
    assert [
        (row.order_id, row.items_before, row.items_after)
        for row in affected_orders.collect()
    ] == [("O1", 2, 1)]
