"""Test reports that have no SQL equivalent against brute-force results or their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from bateia.definitions import DefinitionRegistry
from bateia.reports.customers import client_duplicate_clusters
from bateia.reports.logistics import approx_transit_quantiles
from bateia.reports.orders import freight_allocation
from bateia.reports.sketches import approx_active_customers, approx_dominant_keys
from tests.brute_force import find_component_roots, within_one_edit
from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    settings,
    write_extracts,
)

DEFINITIONS = DefinitionRegistry()


@pytest.fixture(params=["sample", "dirty", "empty"])
def source(request, data_root) -> str:
    return (
        str(data_root / "sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def get_expected_rows(name: str, source: str) -> list[dict]:
    return run_sql(DEFINITIONS.statement(name), source).to_pylist()


def test_duplicate_clusters_match_pairwise_comparison(spark, source):
    clients = [
        client
        for client in get_expected_rows("refined_dim_clients", source)
        if client["customer_id"]
    ]
    candidates = [
        client for client in clients if client["city"] and client["customer_name"]
    ]
    edges = [
        (a["customer_id"], b["customer_id"])
        for a, b in combinations(candidates, 2)
        if a["city"] == b["city"]
        and within_one_edit(a["customer_name"], b["customer_name"])
    ]
    roots = find_component_roots([client["customer_id"] for client in clients], edges)
    sizes = Counter(roots.values())
    assert collect_sorted_rows(client_duplicate_clusters(spark, source)) == sorted(
        (c, r, sizes[r]) for c, r in roots.items()
    )


def test_name_matching_allows_one_edit_at_any_position_but_not_transpositions(
    spark, tmp_path
):
    long_name = "Comércio " * 300
    names = {"A1": f"{long_name}x", "A2": f"{long_name}y", "A3": f"z{long_name}x"}
    names |= {"B1": "ab", "B2": "ba", "C1": "q", "C2": "\U0001f600"}
    blank_fields = dict.fromkeys(("segmento", "porte", "estado"), "")
    customers = [
        {**blank_fields, "customer_id": key, "nome_cliente": name, "cidade": "Vila"}
        for key, name in names.items()
    ]
    clusters = client_duplicate_clusters(
        spark, write_extracts(tmp_path, crm_customers=customers)
    )
    assert [cluster for _, cluster, _ in collect_sorted_rows(clusters)] == [
        "A1",
        "A1",
        "A1",
        "B1",
        "B2",
        "C1",
        "C1",
    ]


def test_freight_allocation_matches_sql_when_order_exceeds_max_group_rows(spark, dirty):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        allocations = freight_allocation(spark, dirty, max_group_rows=4)
        assert_tables_equal(
            allocations, run_sql(DEFINITIONS.statement("freight_allocation"), dirty)
        )


def test_active_customer_estimates_are_within_five_percent(spark, source):
    channel_by_seller = {
        seller["seller_id"]: seller["channel_name"]
        for seller in get_expected_rows("seller_profiles", source)
    }
    customer_ids = defaultdict(list)
    for sale in get_expected_rows("gold_fct_sales_master", source):
        day = sale["order_date"]
        if (
            not sale["is_cancelled"]
            and sale["customer_id"] is not None
            and day
            and 2024 <= day.year <= 2026
        ):
            for period in (f"{day:%Y-%m}", f"{day:%Y}", "ALL"):
                customer_ids[channel_by_seller.get(sale["seller_id"]), period].append(
                    sale["customer_id"]
                )
    expected = {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for key, ids in customer_ids.items()
    }
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_active_customers(spark, source))
    } == expected


def test_transit_quantile_rank_error_is_within_half_percent(spark, source):
    transit_hours = defaultdict(list)
    for delivery in get_expected_rows("chosen_deliveries", source):
        dispatched_at = delivery["dispatched_at"]
        delivered_at = delivery["delivered_at"]
        if dispatched_at and delivered_at and delivered_at >= dispatched_at:
            transit_hours[delivery["carrier_name"], delivery["shipping_mode"]].append(
                (delivered_at - dispatched_at) / timedelta(hours=1)
            )
    actual = collect_sorted_rows(approx_transit_quantiles(spark, source))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(hours) for key, hours in transit_hours.items()
    }
    for carrier, mode, count, *estimates in actual:
        hours = sorted(transit_hours[carrier, mode])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


def check_dominant_keys(spark, source: str) -> None:
    sales = run_sql(DEFINITIONS.statement("refined_fact_sales"), source)
    columns = ("product_id", "customer_id", "seller_id")
    total = sales.num_rows
    exact_counts = Counter(
        (column, key)
        for column in columns
        for key in sales[column].drop_null().to_pylist()
    )
    actual = collect_sorted_rows(approx_dominant_keys(spark, source))
    assert {key for key, count in exact_counts.items() if count >= 0.01 * total} <= {
        row[:2] for row in actual
    }
    for column, key, estimate, total_rows in actual:
        assert exact_counts[column, key] >= 0.005 * total
        assert abs(estimate - exact_counts[column, key]) <= math.ceil(0.001 * total)
        assert total_rows == total


def test_finds_all_dominant_keys(spark, source):
    check_dominant_keys(spark, source)


def test_finds_dominant_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    items = [
        {"product_code": f"HOT{n % 100}" if n % 100 < 5 else f"P{n}"}
        for n in range(100_000)
    ]
    check_dominant_keys(spark, write_extracts(tmp_path, erp_order_items=items))
