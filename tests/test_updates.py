"""Tests that updates, incremental loads, backfills, merges and retractions reach the reporting view. All data is synthetic."""

from datetime import date, datetime

import pytest

from bateia import Warehouse
from bateia.jobs import JOBS
from bateia.layers.model import SalesModel
from bateia.layers.view import VIEW_NAME
from bateia.plans.build import TABLE_SPECS, get_table_layer
from bateia.plans.refresh import build_layers
from bateia.session import run_concurrently
from bateia.sources.audit import drop_audit_columns
from bateia.sources.extracts import read_extract
from bateia.sources.schemas import FEED_SCHEMAS, LOADED_AT
from tests.support import collect_sorted_rows, write_extracts

JUNE_3 = datetime(2025, 6, 3)
JUNE_4 = datetime(2025, 6, 4)
JULY_1 = datetime(2025, 7, 1)


def collect_view_rows(warehouse: Warehouse, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.spark.table(warehouse.gold.qualify(VIEW_NAME)), *columns
    )


def assert_matches_full_rebuild(warehouse: Warehouse, table_names=TABLE_SPECS) -> None:
    def assert_table_matches(name: str) -> None:
        rebuilt_df = SalesModel(warehouse.spark, warehouse.raw.read_table).table(name)
        stored_df = get_table_layer(warehouse, name).read_table(name)
        assert collect_sorted_rows(
            drop_audit_columns(stored_df)
        ) == collect_sorted_rows(drop_audit_columns(rebuilt_df)), name

    run_concurrently(warehouse.spark, assert_table_matches, table_names)


@pytest.fixture
def append_raw(spark, tmp_path_factory, warehouse):
    """Seed the warehouse layers with one April 2025 order and return a function that appends rows to the raw tables."""

    def append(feed_names=None, **tables) -> None:
        source = write_extracts(tmp_path_factory.mktemp("load"), **tables)
        feed_dfs = {
            name: read_extract(spark, source, name) for name in feed_names or tables
        }
        run_concurrently(
            spark,
            lambda name: warehouse.raw.table(name).apply(feed_dfs[name]),
            feed_dfs,
        )

    append(
        FEED_SCHEMAS,
        erp_order_items=[
            {"order_id": "O1", "product_code": "P1", "total_item": "10"},
            {"total_item": "1"},
        ],
        erp_order_headers=[
            {"order_id": "O1", "order_date": "2025-04-10", "customer_code": "C1"}
        ],
        product_dump=[
            {
                "product": {"product_id": "P1", "category": "Old"},
                "updated_at": "2025-01-01",
            }
        ],
        crm_customers=[{"customer_id": "C1", "segmento": "Varejo"}],
    )
    build_layers(warehouse)
    return append


def test_incremental_load_updates_view_and_cube_stays_in_sync(
    spark, warehouse, append_raw
):
    def get_cube_yearly_revenue() -> list[tuple]:
        return collect_sorted_rows(
            JOBS["sales_kpi_cube"](spark, warehouse).filter("total_level = 7"),
            "year",
            "net_revenue",
        )

    JOBS["incremental_fct_sales"](spark, warehouse)
    append_raw(
        erp_order_items=[{"order_id": "O2", "total_item": "5", LOADED_AT: JULY_1}],
        erp_order_headers=[
            {"order_id": "O1", "order_date": "2024-12-31", LOADED_AT: JULY_1}
        ],
    )
    assert (
        get_cube_yearly_revenue()
        == collect_view_rows(warehouse, "year", "net_revenue")
        == [(None, 1), (2025, 10)]
    )
    JOBS["incremental_fct_sales"](spark, warehouse)
    assert collect_view_rows(warehouse, "year", "net_revenue") == [
        (None, 1),
        (None, 5),
        (2024, 10),
    ]
    quarterly_revenue = collect_sorted_rows(
        JOBS["revenue_by_region_quarter"](spark, warehouse), "year", "net_revenue"
    )
    assert get_cube_yearly_revenue() == quarterly_revenue == [(None, 6), (2024, 10)]


def test_backfill_and_dimension_merges_update_view_and_reports(
    spark, tmp_path, warehouse, append_raw
):
    order_dates = {"O2": "2025-06-30", "O3": "2025-07-01"}
    append_raw(
        erp_order_items=[
            {"order_id": order_id, "total_item": "5", LOADED_AT: JULY_1}
            for order_id in order_dates
        ],
        erp_order_headers=[
            {"order_id": order_id, "order_date": order_date, LOADED_AT: JULY_1}
            for order_id, order_date in order_dates.items()
        ],
        product_dump=[
            {
                "product": {"product_id": "P1", "category": "New"},
                "updated_at": "2025-02-01",
            }
        ],
    )
    JOBS["backfill_sales_quarter"](spark, warehouse)
    JOBS["merge_dim_products"](spark, warehouse, batches=1)
    assert collect_view_rows(warehouse, "order_id", "category") == [
        (None, None),
        ("O1", "NEW"),
        ("O2", None),
    ]

    workbook_rows = [{"sheet_row": 1, "customer_id": "c1", "segmento": "Governo"}]
    JOBS["merge_dim_clients"](
        spark, write_extracts(tmp_path / "crm", crm_workbook=workbook_rows), warehouse
    )
    segment_revenue_df = JOBS["revenue_by_client_segment"](spark, warehouse)
    assert collect_sorted_rows(segment_revenue_df, "segment", "net_revenue") == [
        (None, 6),
        ("GOVERNO", 10),
    ]
