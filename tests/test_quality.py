"""Test the data quality jobs' output tables and thresholds. Results are compared with reference SQL elsewhere."""

import logging
from datetime import datetime, timedelta

import pytest

from bateia import open_model
from bateia.quality.gate import ForeignKeyRule, RowRule, dq_contract_gate
from bateia.quality.keys import sales_drop_orphans
from bateia.quality.records import dq_quarantine_order_items
from bateia.quality.suggestions import to_gate_rules, dq_suggest_contract_rules
from bateia.quality.volumes import dq_load_volume_anomalies
from bateia.sources.schemas import LOADED_AT
from tests.support import append_extract_file, collect_sorted_rows, write_extracts


def test_failing_table_keeps_last_approved_version(spark, tmp_path, warehouse):
    items = [{"quantity": "1"}] * 19 + [{"quantity": "n/a"}]
    source = write_extracts(
        tmp_path / "extracts",
        erp_order_items=items,
        support_tickets=[{"order_id": "O404"}],
    )
    rules = [
        RowRule("positive", "refined_fact_sales", "quantity > 0"),
        ForeignKeyRule(
            "sold",
            "refined_fact_occurrences",
            "order_id",
            "refined_fact_sales",
            "order_id",
        ),
    ]

    def run_gate():
        return collect_sorted_rows(
            dq_contract_gate(spark, source, warehouse, rules),
            "rule_name",
            "failed_rows",
            "table_promoted",
        )

    assert run_gate() == [("positive", 1, True), ("sold", 1, False)]
    append_extract_file(source, "erp_order_items", [{"quantity": "0"}])
    assert run_gate() == [("positive", 2, False), ("sold", 1, False)]
    assert warehouse.gold.table_names() == [
        "approved_refined_fact_sales",
        "dq_contract_report",
    ]
    assert warehouse.gold.read_table("approved_refined_fact_sales").count() == 20


def test_union_of_quarantined_and_accepted_items_equals_input(spark, dirty, warehouse):
    for _ in range(2):
        dq_quarantine_order_items(spark, dirty, warehouse)
    accepted, quarantined = (
        warehouse.refined.read_table(f"order_items_{suffix}")
        for suffix in ("accepted", "quarantine")
    )
    assert accepted.count() > 0
    items = open_model(spark, dirty).raw("erp_order_items")
    assert collect_sorted_rows(
        accepted.union(quarantined.drop("reasons"))
    ) == collect_sorted_rows(items)


def test_logs_dropped_orphan_count(spark, dirty, warehouse, caplog):
    with caplog.at_level(logging.INFO, "bateia"):
        output_count = sales_drop_orphans(spark, dirty, warehouse).count()
    input_count = open_model(spark, dirty).raw("erp_order_items").count()
    assert 0 < output_count < input_count
    assert f"{input_count - output_count} of {input_count} rows removed" in caplog.text


@pytest.mark.parametrize(
    "rows, status", [(1, "LOW"), (2, "OK"), (8, "OK"), (9, "HIGH")]
)
def test_volume_alerts_only_below_half_or_above_twice_baseline(
    spark, tmp_path, warehouse, rows, status
):
    volumes = [4] * 7 + [rows]
    deliveries = [
        {LOADED_AT: datetime(2025, 1, 1) + timedelta(day)}
        for day, count in enumerate(volumes)
        for _ in range(count)
    ]
    history = dq_load_volume_anomalies(
        spark, write_extracts(tmp_path / "extracts", deliveries=deliveries), warehouse
    )
    assert [row[-1] for row in collect_sorted_rows(history)] == ["WARMUP"] * 7 + [
        status
    ]
    assert collect_sorted_rows(
        warehouse.gold.read_table("dq_load_alerts"), "status"
    ) == ([] if status == "OK" else [(status,)])


def test_suggested_rules_fit_historical_data_and_detect_drift(
    spark, tmp_path, warehouse
):
    def make_load_metadata(day_offset: int) -> dict:
        return {LOADED_AT: datetime(2025, 1, 1) + timedelta(day_offset)}

    tickets = [
        {
            **make_load_metadata(n),
            "ticket_id": f"T{n}",
            "severity": ["low", " High"][n % 2] if n < 190 else "P1",
            "order_id": "O1" * (n % 2),
        }
        for n in range(200)
    ]
    items = [{**make_load_metadata(n), "quantity": str(n % 90 + 1)} for n in range(200)]
    source = write_extracts(
        tmp_path / "extracts", support_tickets=tickets, erp_order_items=items
    )
    suggestions = dq_suggest_contract_rules(spark, source, warehouse)
    withheld_reasons = dict(
        collect_sorted_rows(
            suggestions.filter("expression IS NULL"), "rule_name", "withheld_because"
        )
    )
    assert (
        withheld_reasons["support_tickets.order_id:completeness"]
        == "only 80 of 160 rows have a value"
    )
    assert (
        withheld_reasons["support_tickets.status:format"] == "the column has no values"
    )
    assert suggestions.count() == 5 * (6 + 7) and None not in withheld_reasons.values()
    assert dict(
        collect_sorted_rows(
            suggestions.dropna(subset="expression"), "rule_name", "holds"
        )
    ) == {
        "erp_order_items.quantity:completeness": True,
        "erp_order_items.quantity:format": True,
        "erp_order_items.quantity:range": True,
        "support_tickets.order_id:format": True,
        "support_tickets.order_id:value_set": True,
        "support_tickets.severity:completeness": True,
        "support_tickets.severity:format": False,
        "support_tickets.severity:value_set": False,
        "support_tickets.ticket_id:completeness": True,
        "support_tickets.ticket_id:format": True,
        "support_tickets.ticket_id:uniqueness": True,
    }

    append_extract_file(source, "erp_order_items", [{"quantity": "7890000"}] * 20)
    gate_results = dq_contract_gate(
        spark, source, warehouse, to_gate_rules(suggestions.filter("holds"))
    )
    assert collect_sorted_rows(gate_results.filter("NOT rule_passed"), "rule_name") == [
        ("erp_order_items.quantity:range",)
    ]


def test_suggests_rules_for_high_cardinality_mixed_formats_and_small_tables(
    spark, tmp_path
):
    sellers = [
        {"status": f"S{n % 80}", "seller_name": "A-" * (n % 8 + 1)} for n in range(400)
    ]
    source = write_extracts(
        tmp_path, sellers=sellers, sales_channels=[{"id_canal": code} for code in "abc"]
    )
    rule_names = {
        rule.rule_name
        for rule in dq_suggest_contract_rules(spark, source).collect()
        if rule.expression
    }
    assert {
        "sellers.status:value_set",
        "sellers.seller_name:format",
        "sales_channels.id_canal:uniqueness",
    } <= rule_names


def test_rules_inferred_from_sample_data_pass_on_recent_loads(spark, data_root, empty):
    suggestions = (
        dq_suggest_contract_rules(spark, data_root / "sf0.01")
        .dropna(subset="expression")
        .collect()
    )
    assert {row.rule_type for row in suggestions} == {
        "completeness",
        "uniqueness",
        "format",
        "value_set",
        "range",
    }
    assert all(row.past_failure_share <= 0.05 for row in suggestions)
    pass_flags = [row.holds for row in suggestions if row.recent_rows >= 100]
    assert sum(pass_flags) >= 0.95 * len(pass_flags) > 0
    assert dq_suggest_contract_rules(spark, empty).count() == 0
