"""Test that incremental jobs produce the same results regardless of batch boundaries or interrupted runs."""

from datetime import date, datetime

import pytest

from bateia.definitions import DefinitionRegistry
from bateia.jobs import JOBS
from bateia.layers.refined import CLIENT_ATTRIBUTES, clean_clients
from bateia.operators.dedupe import dedupe
from bateia.plans.dimensions import (
    client_versions,
    merge_dim_clients,
    merge_dim_products,
)
from bateia.plans.incremental import incremental_fct_sales
from bateia.plans.partitions import MONTHLY_TABLE, gold_sales_partitioned_layout
from bateia.sources.extracts import read_extract
from bateia.sources.schemas import LOADED_AT
from tests.dirty_data import generate_dirty_tables
from tests.support import (
    SimulatedCrash,
    append_extract_file,
    assert_tables_equal,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    stop_after_publishing,
    write_extracts,
)

DEFINITIONS = DefinitionRegistry()
INCREMENTAL_FEEDS = (
    "erp_order_items",
    "erp_order_headers",
    "deliveries",
    "product_dump",
    "crm_customers",
)


@pytest.mark.parametrize(
    "name", ["incremental_fct_sales", "merge_dim_products", "dim_clients_history"]
)
def test_incremental_load_matches_full_refresh_after_crash_and_rerun(
    spark, tmp_path, warehouse, name
):
    tables = generate_dirty_tables(seed=3)
    cutoff = datetime(2025, 6, 30)
    source = write_extracts(
        tmp_path / "extracts",
        **{
            feed: [row for row in tables[feed] if row[LOADED_AT] <= cutoff]
            for feed in INCREMENTAL_FEEDS
        },
    )
    JOBS[name](spark, source, warehouse)
    for feed in INCREMENTAL_FEEDS:
        append_extract_file(
            source, feed, [row for row in tables[feed] if row[LOADED_AT] > cutoff]
        )
    with stop_after_publishing(), pytest.raises(SimulatedCrash):
        JOBS[name](spark, source, warehouse)
    for _ in range(2):
        assert_tables_equal(
            JOBS[name](spark, source, warehouse),
            run_sql(DEFINITIONS.statement(name), source),
        )


def test_products_without_id_are_quarantined_once_when_batch_count_changes(
    spark, dirty, warehouse
):
    with stop_after_publishing("current_products_quarantine"), pytest.raises(
        SimulatedCrash
    ):
        merge_dim_products(spark, dirty, warehouse, batches=2)
    merge_dim_products(spark, dirty, warehouse, batches=3)
    missing_id_count = run_sql(
        "FROM product_dump WHERE coalesce(trim(product.product_id, ' '), '') = ''",
        dirty,
    ).num_rows
    assert (
        warehouse.refined.read_table("current_products_quarantine").count()
        == missing_id_count
        > 0
    )


def test_workbook_merge_is_idempotent(spark, dirty, warehouse):
    first_df, second_df = (merge_dim_clients(spark, dirty, warehouse) for _ in range(2))
    assert collect_sorted_rows(first_df.drop("action")) == collect_sorted_rows(
        second_df.drop("action")
    )
    assert set(collect_sorted_rows(second_df, "action")) == {("unchanged",)}
    missing_id_count = run_sql(
        "FROM crm_workbook WHERE coalesce(trim(customer_id, ' '), '') = ''", dirty
    ).num_rows
    assert (
        warehouse.refined.read_table("current_clients_quarantine").count()
        == missing_id_count
        > 0
    )


def test_client_history_matches_sql_definition_with_skewed_keys(spark, dirty):
    clients_df = clean_clients(
        read_extract(spark, dirty, "crm_customers")
    ).withColumnRenamed(LOADED_AT, "valid_from")
    history_df = client_versions(
        dedupe(clients_df, ["customer_id", "valid_from"], CLIENT_ATTRIBUTES),
        max_group_rows=5,
    )
    assert_tables_equal(
        history_df, run_sql(DEFINITIONS.statement("dim_clients_history"), dirty)
    )


def test_monthly_layout_preserves_all_rows_and_supports_partition_pruning(
    spark, dirty, empty, warehouse
):
    partition_stats_df = gold_sales_partitioned_layout(spark, dirty, warehouse)
    fact_sql = DEFINITIONS.statement("gold_fct_sales_master")
    partition_stats_sql = f"""SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS row_count,
        coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue, 1::BIGINT AS file_count
        FROM ({fact_sql}) GROUP BY 1"""
    assert_tables_equal(partition_stats_df, run_sql(partition_stats_sql, dirty))
    sales_df = spark.table(warehouse.gold.qualify(MONTHLY_TABLE))
    assert_tables_equal(sales_df.drop("order_month"), run_sql(fact_sql, dirty))
    assert "InMemoryFileIndex(1 paths)" in get_executed_plan(
        sales_df.filter("order_month = '2025-07'")
    )
    assert gold_sales_partitioned_layout(spark, empty, warehouse).count() == 0
