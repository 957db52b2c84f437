"""Test the DataFrame operators against brute-force reference implementations in plain Python."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bateia.operators.asof import join_as_of
from bateia.operators.calendar import calendar_dim
from bateia.operators.clustering import z_order
from bateia.operators.components import connected_components
from bateia.operators.dedupe import dedupe
from bateia.operators.diff import diff_snapshots
from bateia.operators.itemsets import frequent_itemsets
from bateia.operators.joins import attach_lookup, drop_orphans, find_orphans
from bateia.operators.shape import create_local_df
from bateia.operators.windows import GroupWindows, SlicedWindows, apply_group_windows
from tests.brute_force import find_component_roots
from tests.support import sort_rows, collect_sorted_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_dedupe_keeps_one_intact_row_per_key_regardless_of_input_order(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("a", None, "zz"),
        (None, 1, "é"),
        (None, 1, "z"),
    ]
    for input_rows in (rows, rows[::-1], rows * 2):
        deduped_df = dedupe(
            create_local_df(spark, input_rows, "key string, version int, text string"),
            ["key"],
            ["version"],
        )
        assert collect_sorted_rows(deduped_df) == [(None, 1, "é"), ("a", 2, "b")]


def test_lookup_joins_and_orphan_filters(spark):
    child_df = create_local_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, n int"
    )
    parent_df = create_local_df(
        spark, [("a", "x"), ("a", "y"), (None, "z")], "id string, name string"
    )
    join_keys = {"key": "id"}
    assert collect_sorted_rows(drop_orphans(child_df, parent_df, join_keys)) == [
        ("a", 1),
        ("a", 1),
    ]
    assert collect_sorted_rows(find_orphans(child_df, parent_df, join_keys)) == [
        (None, 3),
        ("b", 2),
    ]
    joined_rows = collect_sorted_rows(
        attach_lookup(child_df.distinct(), parent_df, join_keys), "n", "name"
    )
    assert joined_rows == [(1, "x"), (1, "y"), (2, None), (3, None)]
    assert (3, "z") in collect_sorted_rows(
        attach_lookup(child_df, parent_df, join_keys, null_safe=True), "n", "name"
    )


def test_calendar_includes_start_and_end_dates(spark):
    days = collect_sorted_rows(
        calendar_dim(spark, date(2024, 1, 1), date(2026, 12, 31))
    )
    assert len(days) == 1096
    assert days[59] == (date(2024, 2, 29), 2024, 2, "February", 1)
    assert days[-1] == (date(2026, 12, 31), 2026, 12, "December", 4)


def test_sliced_windows_match_group_windows(spark):
    rng = random.Random(0)
    records = [
        (rng.choice(["hot", "hot", None, str(rng.randrange(30))]), n, rng.randrange(9))
        for n in range(400)
    ]
    input_df = create_local_df(
        spark, [*records, ("hot", None, 5)], "key string, place int, value int"
    )

    def add_window_columns(df, windows):
        df = windows.totals(df, total=F.col("value"))
        df = windows.running(df, ["place"], so_far=F.col("value"), n=F.lit(1))
        df = windows.previous(df, ["place"], "last", F.col("value"))
        return windows.following(df, ["place"], "next", F.col("n"))

    expected = collect_sorted_rows(add_window_columns(input_df, GroupWindows(["key"])))
    with settings(spark, NO_COALESCE_CONF):
        assert (
            collect_sorted_rows(add_window_columns(input_df, SlicedWindows(["key"])))
            == expected
        )
        assert (
            collect_sorted_rows(
                apply_group_windows(
                    input_df, ["key"], add_window_columns, max_group_rows=50
                )
            )
            == expected
        )


def test_as_of_join_matches_latest_change_on_or_before_date(spark):
    rng = random.Random(0)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(20)]
    changes = {(rng.choice("ab"), rng.choice(days)): n for n in range(8)}
    left_rows = [
        (rng.choice(["a", "b", "c", None]), rng.choice([*days, None]))
        for _ in range(200)
    ]

    def get_value_as_of(key, day):
        candidates = [
            (valid_from, value)
            for (k, valid_from), value in changes.items()
            if k == key and day and valid_from <= day
        ]
        return max(candidates)[1] if candidates else None

    history_rows = [(*change, value) for change, value in changes.items()]
    history_df = create_local_df(spark, history_rows, "key string, day date, value int")
    joined_df = join_as_of(
        create_local_df(spark, left_rows, "key string, day date"),
        history_df,
        "key",
        "day",
        "value",
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        [(*row, get_value_as_of(*row)) for row in left_rows]
    )


@pytest.mark.parametrize("shape", ["shuffled chain", "random", "no edges"])
def test_connected_components(spark, shape):
    rng = random.Random(0)
    nodes = rng.sample(range(300), 300)
    edges = {
        "shuffled chain": list(zip(nodes, nodes[1:])),
        "random": [
            (rng.choice([299, *rng.sample(nodes, 3)]), rng.choice(nodes))
            for _ in range(200)
        ]
        * 2,
        "no edges": [(1, 1)],
    }[shape]
    expected = sorted(
        (node, root)
        for node, root in find_component_roots(nodes, edges).items()
        if node != root
    )
    assert (
        collect_sorted_rows(
            connected_components(
                create_local_df(spark, edges, "a int, b int"), "a", "b"
            )
        )
        == expected
    )


@pytest.mark.parametrize("min_support, block_items", [(3, 64), (3, 3), (1, 4)])
def test_frequent_itemsets_are_exact_with_and_without_large_baskets(
    spark, min_support, block_items
):
    rng = random.Random(0)
    basket_sizes = [14, 13, 11, 9, 9, *(rng.randint(1, 5) for _ in range(40))]
    baskets = [
        sorted(rng.sample("abcdefghijklmn", basket_size))
        for basket_size in basket_sizes
    ]
    support = Counter(
        items
        for basket in baskets
        for size in range(1, 5)
        for items in combinations(basket, size)
    )
    expected = {
        items: (
            count,
            pytest.approx(
                count
                / len(baskets)
                / math.prod(support[item,] / len(baskets) for item in items)
            ),
        )
        for items, count in support.items()
        if len(items) > 1 and count >= min_support
    }
    records = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    items_df = create_local_df(
        spark,
        [*records, *records[::5], (None, "a"), ("x", None)],
        "basket string, item string",
    )
    actual = frequent_itemsets(
        items_df, "basket", "item", min_support, 4, block_items
    ).collect()
    assert len(actual) == len(expected)
    assert {tuple(items): (count, lift) for items, count, lift in actual} == expected


def test_frequent_itemsets_count_skewed_basket_without_combinatorial_explosion(spark):
    large_basket = spark.range(30_000).select(
        F.lit(-1).alias("basket"), F.col("id").alias("item")
    )
    small_baskets = spark.range(60_000).select(
        F.floor(F.col("id") / 2).alias("basket"), (F.col("id") % 30_000).alias("item")
    )
    itemsets_df = frequent_itemsets(
        large_basket.unionByName(small_baskets),
        "basket",
        "item",
        min_support=3,
        max_size=4,
    )
    assert collect_sorted_rows(itemsets_df, "items", "support") == [
        ([n, n + 1], 3) for n in range(0, 30_000, 2)
    ]


def test_z_order_clusters_rows_by_both_columns(spark):
    grid = create_local_df(
        spark,
        [(f"{a:02d}", f"{b:02d}") for a in range(32) for b in range(32)],
        "a string, b string",
    )
    sorted_rows = grid.orderBy(z_order(grid, ["a", "b"])).collect()
    for start in range(0, len(sorted_rows), 64):
        assert [
            len(set(column)) for column in zip(*sorted_rows[start : start + 64])
        ] == [8, 8]


def test_snapshot_diff_is_null_safe_and_returns_only_changed_rows(spark):
    schema = "key string, a int, b string"
    before = create_local_df(
        spark, [("same", None, None), ("gone", 1, "x"), ("edited", None, "x")], schema
    )
    after = create_local_df(
        spark, [("same", None, None), ("new", None, None), ("edited", 2, None)], schema
    )
    assert collect_sorted_rows(diff_snapshots(before, after, ["key"])) == [
        ("edited", "updated", "a,b", 2, None),
        ("gone", "deleted", None, 1, "x"),
        ("new", "inserted", None, None, None),
    ]
