"""Test the full refresh on a hand-built landing zone, and jobs on persisted layers. All records are synthetic."""

import os
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest

from bateia import LayerNames, Rules, Warehouse, open_model
from bateia.cli import main
from bateia.jobs import JOBS
from bateia.layers import gold, refined, view
from bateia.plans.build import TABLE_SPECS, GrainError, store_tables
from bateia.plans.refresh import full_refresh
from bateia.quality.gate import STANDARD_RULES, QualityGateError, RowRule
from bateia.session import run_concurrently
from bateia.sources.extracts import read_extract
from bateia.sources.schemas import FEED_SCHEMAS
from bateia.storage.files import list_names
from bateia.storage.publishing import SchemaChangeError
from tests.support import collect_sorted_rows, write_files


@pytest.fixture(scope="module")
def stored(spark, dirty, tmp_path_factory) -> Warehouse:
    """A warehouse with all three layers built from the dirty extracts."""
    warehouse = Warehouse(
        spark,
        str(tmp_path_factory.mktemp("stored")),
        LayerNames("bronze", "silver", "star"),
    )
    extracts = {name: read_extract(spark, dirty, name) for name in FEED_SCHEMAS}
    run_concurrently(
        spark, lambda name: warehouse.raw.write_table(extracts[name], name), extracts
    )
    store_tables(open_model(spark, warehouse), warehouse, TABLE_SPECS)
    return warehouse


def test_cli_loads_each_layer_and_view_reflects_new_data(
    spark, landing, warehouse, tmp_path, capsys
):
    schemas = {
        "raw": warehouse.raw.schema,
        "refined": warehouse.refined.schema,
        "gold": warehouse.gold.schema,
    }
    warehouse_args = [
        "--warehouse",
        warehouse.root,
        *(f"--{layer}={schema}" for layer, schema in schemas.items()),
    ]
    main(["refresh", landing, *warehouse_args])
    assert view.VIEW_NAME in capsys.readouterr().out

    write_files(
        tmp_path / "landing",
        {"erp_order_items/more.csv": "order_id,product_code,total_item\nO1,P3,99\n"},
    )
    main(["ingest", landing, *warehouse_args])
    for job in ("refined_layer_build", "gold_layer_build"):
        main(["run", job, *warehouse_args])
    assert spark.table(warehouse.gold.qualify(view.VIEW_NAME)).count() == 3

    main(
        [
            "run",
            "top_products_by_category",
            "--set",
            "top=1",
            "--output",
            str(tmp_path / "top"),
            *warehouse_args,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "top")), "product_id", "net_revenue"
    ) == [("P1", 10), ("P3", 99)]
    with pytest.raises(SystemExit, match="it has: top"):
        main(["run", "top_products_by_category", "--set", "best=1", *warehouse_args])


def test_quality_gate_failure_aborts_refresh_before_gold_layer(landing, warehouse):
    with pytest.raises(QualityGateError, match="quantity_positive fails 1 of 2"):
        full_refresh(landing, warehouse, run_id="monday", gate=STANDARD_RULES)
    assert warehouse.gold.table_names() == ["dq_contract_report"]
    assert (
        full_refresh(
            landing, warehouse, run_id="monday", gate=STANDARD_RULES[:1]
        ).count()
        == 25
    )


def test_sql_command_registers_views_missing_from_catalog(spark, stored, tmp_path):
    spark.sql(f"DROP VIEW IF EXISTS star.{view.VIEW_NAME}")
    for name in ("bronze.erp_order_items", "star.gold_fct_sales_master"):
        spark.sql(f"DROP VIEW {name}")
    warehouse_args = [
        "--warehouse",
        stored.root,
        "--raw",
        "bronze",
        "--refined",
        "silver",
        "--gold",
        "star",
    ]
    main(
        [
            "sql",
            f"SELECT order_id FROM star.{view.VIEW_NAME}",
            *warehouse_args,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == spark.table("bronze.erp_order_items").count()
        > 0
    )


def test_quality_gate_promotes_only_passing_stored_tables(spark, stored, warehouse):
    rules = [
        RowRule("any", "refined_dim_regions", "true"),
        RowRule("none", "refined_dim_sellers", "false"),
    ]
    JOBS["dq_contract_gate"](spark, stored, warehouse, rules)
    assert list_names(spark, warehouse.gold.folder) == [
        "_parts",
        "approved_refined_dim_regions",
        "dq_contract_report",
    ]
    approved = warehouse.gold.read_table("approved_refined_dim_regions")
    assert collect_sorted_rows(approved) == collect_sorted_rows(
        stored.refined.read_table("refined_dim_regions")
    )


def test_fact_table_with_join_fanout_is_not_published(spark, stored):
    original_version = stored.gold.table("gold_fct_sales_master").version()
    with patch.object(
        gold, "chosen_deliveries", lambda deliveries: deliveries
    ), pytest.raises(GrainError):
        JOBS["gold_fct_sales_master"](spark, stored)
    assert stored.gold.table("gold_fct_sales_master").version() == original_version


def test_only_location_and_calendar_dimensions_reject_schema_changes(
    spark, stored, warehouse
):
    model = open_model(spark, stored)
    old_schema_df = spark.range(1)
    for name in ("gold_dim_products", "gold_dim_locations", "gold_dim_calendar"):
        warehouse.gold.write_table(old_schema_df, name)
    store_tables(model, warehouse, ["gold_dim_products"])
    for name in ("gold_dim_locations", "gold_dim_calendar"):
        with pytest.raises(SchemaChangeError):
            store_tables(model, warehouse, [name])


def test_fanout_audit_matches_literal_view_row_counts(spark, stored):
    model = open_model(spark, stored)
    literal_view = view.build_star_view(
        {name: model.table(name) for name in view.VIEW_TABLES}, grain="literal"
    )
    audit = JOBS["analytics_view_fanout_audit"](spark, model)
    row_counts = literal_view.groupBy("region_name", "state").count()
    assert collect_sorted_rows(row_counts) == collect_sorted_rows(
        audit, "region_name", "state", "joined_rows"
    )
    assert (
        literal_view.count()
        > model.master_view.count()
        == model.gold_fct_sales_master.count()
    )


def test_business_rules_are_configurable(spark, dirty):
    rules = Rules(
        missing_label="?",
        cancelled_status="CANCELADA",
        sla_days=0,
        calendar_end=date(2024, 12, 31),
    )
    model = open_model(spark, dirty, rules)
    fact_rows = model.gold_fct_sales_master.collect()
    view_rows = model.master_view.collect()
    assert {row.status_item for row in fact_rows if row.is_cancelled} == {"CANCELADA"}
    assert "?" in {row.shipping_mode for row in fact_rows}
    assert min(row.lead_time_days for row in view_rows if row.is_delayed) == 1
    assert {row.year for row in view_rows} == {2024, None}


def test_keep_unknown_channel_preserves_unmatched_channel_id(spark, dirty):
    sellers, channels = (
        read_extract(spark, dirty, name) for name in ("sellers", "sales_channels")
    )
    assert ("CN0",) not in collect_sorted_rows(
        refined.build_dim_sellers(sellers, channels), "canal_id"
    )
    assert ("CN0",) in collect_sorted_rows(
        refined.build_dim_sellers(sellers, channels, keep_unknown_channel=True),
        "canal_id",
    )
