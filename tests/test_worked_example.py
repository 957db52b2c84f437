"""Tests of jobs against hand-calculated results for a few synthetic orders, and invariants that hold for any data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from bateia import open_model
from bateia.jobs import JOBS
from bateia.session import run_concurrently
from bateia.sources.schemas import LOADED_AT, SOURCE_FILE
from tests.support import collect_sorted_rows, write_extracts


def audit_values(load_date: str) -> dict:
    return {LOADED_AT: datetime.fromisoformat(load_date), SOURCE_FILE: load_date}


def item(
    order_id: str | None,
    product_code: str,
    quantity: str,
    total: str,
    load_date: str,
    status: str = "Faturado",
) -> dict:
    values = {
        "order_id": order_id,
        "product_code": product_code,
        "quantity": quantity,
        "total_item": total,
    }
    return {**values, "item_status": status, **audit_values(load_date)}


def header(
    order_id: str,
    order_date: str,
    customer_code: str | None,
    seller_id: str,
    load_date: str,
) -> dict:
    return {
        "order_id": order_id,
        "order_date": order_date,
        "customer_code": customer_code,
        "seller_id": seller_id,
        **audit_values(load_date),
    }


def delivery_notice(
    delivery_id: str,
    order_id: str,
    status: str,
    cost: str | None,
    load_date: str,
    delivered_at: str | None = None,
) -> dict:
    values = {
        "delivery_id": delivery_id,
        "order_ref": order_id,
        "delivery_status": status,
        "cost": cost,
    }
    return {
        **values,
        "timestamps": {"shipped_at": "2025-03-02", "delivered_at": delivered_at},
        **audit_values(load_date),
    }


EXAMPLE = {
    "erp_order_items": [
        item("O1", "P1", "10", "100", "2024-02-02"),
        item("O1", "P2", "1", "30", "2024-02-02"),
        item("O2", "P1", "12", "144", "2025-03-02"),
        item("O2", "P1", "-1", "-12", "2025-03-21"),
        item("O3", "P3", "2", "50", "2025-03-02"),
        item("O3", "P3", "2", "50", "2025-12-24"),
        item("O4", "P1", "three", "9", "2025-03-02"),
        item("O5", "P1", "1", "70", "2025-03-02", "Cancelado"),
        item("O6", "P1", "1", "4", "2025-03-02"),
        item(None, "P1", "1", "2", "2025-03-02"),
    ],
    "erp_order_headers": [
        header("O1", "2024-02-01", "C1", "V1", "2024-02-02"),
        header("O2", "2025-02-28", "C1", "V1", "2025-03-02"),
        header("O2", "2025-03-01", "C1", "V1", "2025-12-24"),
        header("O3", "2025-03-01", None, "V1", "2025-03-02"),
        header("O4", "2025-03-01", "C1", "V-1", "2025-03-02"),
        header("O5", "2025-03-01", "C1", "V1", "2025-03-02"),
        header("O6", "soon", "C1", "V1", "2025-03-02"),
    ],
    "deliveries": [
        delivery_notice("D1", "O1", "Delivered", "5", "2025-03-05"),
        delivery_notice("D1", "O1", "In Transit", None, "2025-03-09"),
        delivery_notice("D2", "O2", "Delivered", "5", "2025-03-05", "2025-03-04"),
        delivery_notice("D2", "O2", "Returned\t", "8", "2025-03-09", "2025-03-04"),
        delivery_notice("D3", "O3", "In Transit", "9", "2025-03-03"),
        delivery_notice("D3", "O3", "lost", "6", "2025-03-09"),
        delivery_notice("D4", "O4", "Delivered", "1", "2025-03-05", "2025-03-04"),
        delivery_notice("D5", "O4", "In Transit", "2", "2025-03-05"),
    ],
    "support_tickets": [
        {
            "ticket_id": "T1",
            "order_id": "O2",
            "status": status,
            "created_at": "2025-03-05",
            **audit_values(load_date),
        }
        for status, load_date in (("Open", "2025-03-06"), ("Closed", "2025-04-15"))
    ],
    "product_dump": [
        {"product": {"product_id": code, "category": "Bebidas"}}
        for code in ("P1", "P2", "P3")
    ],
    "sellers": [{"seller_id": "V1", "regional_code": "S"}],
    "legacy_regions": [
        {"regional_code": "S", "regional_name": "Sul", "state": state}
        for state in ("SC", "PR")
    ],
    "crm_customers": [
        {"customer_id": "C1", "segmento": segment, **audit_values(load_date)}
        for segment, load_date in (("Varejo", "2024-01-01"), ("Governo", "2025-01-01"))
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("example"), **EXAMPLE)


def test_report_totals_reconcile_with_fact_table_on_dirty_data(spark, dirty):
    fact_df = open_model(spark, dirty).gold_fct_sales_master
    revenue_by_year = dict(
        fact_df.groupBy(F.year("order_date")).sum("net_revenue").collect()
    )

    def get_total_revenue(job_name: str) -> object:
        report_df = JOBS[job_name](spark, dirty).filter(
            "total_level = 15" if job_name == "sales_kpi_cube" else "true"
        )
        return report_df.agg(F.sum("net_revenue")).first()[0]

    reports = [
        "revenue_by_region_quarter",
        "sales_kpi_cube",
        "revenue_by_segment_history",
        "revenue_by_client_segment",
    ]
    assert set(run_concurrently(spark, get_total_revenue, reports)) == {
        sum(filter(None, revenue_by_year.values()))
    }
    bridge_rows = JOBS["revenue_price_volume_bridge"](spark, dirty).collect()
    assert all(sum(row[1:-1]) == row.net_revenue for row in bridge_rows)
    assert [sum(row[col_index] for row in bridge_rows) for col_index in (1, -1)] == [
        revenue_by_year[2024],
        revenue_by_year[2025],
    ]


def test_flattened_attributes_preserve_original_number_formatting(spark, tmp_path):
    digits = "1234567890" * 4
    attributes = f'{{"id": {digits}, "list": [-0, true, "7", [1e400]], "box": {{"kg": 1.50, "note": "x\\": 1"}}}}'
    source = write_extracts(
        tmp_path,
        product_dump=[{"attributes": text} for text in (attributes, '{"id": 01}')],
    )
    assert collect_sorted_rows(
        JOBS["product_attributes_flatten"](spark, source).drop(
            "product_code", "last_api_update"
        )
    ) == [
        ("box", None, '{"kg":1.50,"note":"x\\": 1"}'),
        ("id", None, digits),
        ("list", 1, "-0"),
        ("list", 2, "true"),
        ("list", 3, "7"),
        ("list", 4, "[1e400]"),
    ]


def test_duplicate_clustering_handles_very_long_names(spark, tmp_path):
    names = [
        "AB" * 50_000,
        "AB" * 25_000 + "B" + "AB" * 24_999,
        "A" * 100_000,
        "A" * 99_999,
        "A" * 99_997,
    ]
    customers = [
        {"customer_id": f"C{n}", "nome_cliente": name, "cidade": "Vila"}
        for n, name in enumerate(names)
    ]
    clusters_df = JOBS["client_duplicate_clusters"](
        spark, write_extracts(tmp_path, crm_customers=customers)
    )
    assert [
        cluster_id
        for _, cluster_id in collect_sorted_rows(
            clusters_df, "customer_id", "cluster_id"
        )
    ] == ["C0", "C0", "C2", "C2", "C4"]
