"""Tests that streaming jobs produce the same tables regardless of arrival order, batching, and crashes."""

import os
import random
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from bateia.definitions import DefinitionRegistry
from bateia.jobs import JOBS
from bateia.sources.schemas import LOADED_AT
from bateia.streaming.deliveries import stream_missing_delivery_alerts
from bateia.streaming.ingest import stream_feed
from bateia.streaming.sales import stream_fact_sales
from tests.dirty_data import generate_dirty_tables
from tests.support import (
    append_extract_file,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    stop_after_publishing,
    write_extracts,
    write_files,
    count_written_rows,
)
from tests.workbooks import workbook_bytes

STREAMED_FEEDS = {
    "stream_dedupe_tickets": ["support_tickets"],
    "stream_critical_ticket_windows": ["support_tickets"],
    "stream_order_delivery_upsert": ["deliveries"],
    "stream_missing_delivery_alerts": ["erp_order_headers", "deliveries"],
    "stream_fact_sales": ["erp_order_items", "erp_order_headers"],
    "stream_category_revenue": ["erp_order_items"],
    "stream_load_volume_alerts": ["erp_order_items", "support_tickets"],
}


@pytest.mark.parametrize("name", STREAMED_FEEDS)
def test_stream_matches_reference_sql_after_out_of_order_batches_and_crash(
    spark, tmp_path, warehouse, name
):
    tables = generate_dirty_tables(seed=2)
    source = write_extracts(tmp_path / "extracts", product_dump=tables["product_dump"])
    for feed in STREAMED_FEEDS[name]:
        random.Random(0).shuffle(tables[feed])

    def append_batch_and_run(batch_index: int):
        for feed in STREAMED_FEEDS[name]:
            append_extract_file(source, feed, tables[feed][batch_index::3])
        return JOBS[name](spark, source, warehouse)

    append_batch_and_run(0)
    with stop_after_publishing(), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        append_batch_and_run(1)
    assert_tables_equal(
        append_batch_and_run(2), run_sql(DefinitionRegistry().statement(name), source)
    )


def test_items_are_emitted_without_header_and_only_stale_rows_are_rewritten(
    spark, tmp_path, warehouse
):
    source = write_extracts(
        tmp_path / "extracts", erp_order_items=[{"order_id": "O1"}, {"order_id": "O2"}]
    )

    def run_sales_stream():
        return collect_sorted_rows(
            stream_fact_sales(spark, source, warehouse),
            "order_id",
            "seller_id",
            "has_header",
        )

    assert run_sales_stream() == [("O1", None, False), ("O2", None, False)]
    append_extract_file(
        source,
        "erp_order_headers",
        [{"order_id": "o1", "seller_id": "V2", LOADED_AT: datetime(2025, 2, 1)}],
    )
    assert run_sales_stream() == [("O1", "V2", True), ("O2", None, False)]
    append_extract_file(
        source,
        "erp_order_headers",
        [{"order_id": "O1", "seller_id": "V9", LOADED_AT: datetime(2025, 1, 1)}],
    )
    append_extract_file(source, "erp_order_items", [{"order_id": "O1"}])
    assert run_sales_stream() == [
        ("O1", "V2", True),
        ("O1", "V2", True),
        ("O2", None, False),
    ]
    assert count_written_rows(warehouse.refined.table("streamed_fact_sales")) == 4


def test_missing_delivery_alert_is_raised_updated_and_retracted(
    spark, tmp_path, warehouse
):
    header = {"order_id": "O1", LOADED_AT: datetime(2025, 3, 1)}
    source = write_extracts(tmp_path / "extracts", erp_order_headers=[header])

    def append_notice_and_get_alerts(order_id: str | None, load_day: int):
        append_extract_file(
            source,
            "deliveries",
            [{"order_ref": order_id, LOADED_AT: datetime(2025, 3, load_day)}],
        )
        return collect_sorted_rows(
            stream_missing_delivery_alerts(spark, source, warehouse),
            "deadline",
            "first_notice_at",
        )

    deadline = datetime(2025, 3, 11)
    assert append_notice_and_get_alerts(None, 11) == []
    assert append_notice_and_get_alerts(None, 12) == [(deadline, None)]
    assert append_notice_and_get_alerts("O1", 20) == [(deadline, datetime(2025, 3, 20))]
    assert append_notice_and_get_alerts("O1", 11) == []


@pytest.mark.parametrize(
    "feed, column, content",
    [
        ("sellers", "seller_id", "status;seller_id\nAtivo;7\n"),
        (
            "sales_channels",
            "id_canal",
            workbook_bytes([["id_canal", "nome_canal"], [7]]),
        ),
    ],
    ids=["csv", "xlsx"],
)
def test_files_with_header_are_ingested_exactly_once_even_with_old_mtime(
    tmp_path, warehouse, feed, column, content
):
    landing_dir = tmp_path / "landing"

    def ingest_and_collect() -> list[tuple]:
        return collect_sorted_rows(
            stream_feed(str(landing_dir), warehouse, feed), column
        )

    assert ingest_and_collect() == []
    write_files(
        landing_dir, {f"{feed}/2026/first [1] 50%": content, f"{feed}/empty": ""}
    )
    assert ingest_and_collect() == [("7",)]
    write_files(landing_dir, {f"{feed}/restored": content})
    os.utime(landing_dir / feed / "restored", (0, datetime(2001, 1, 1).timestamp()))
    assert ingest_and_collect() == ingest_and_collect() == [("7",), ("7",)]
