"""Source file lineage for the sales fact, and a change feed of orders affected by later loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.numbers import money_sum, zero_if_null
from bateia.layers import gold, refined
from bateia.layers.model import Source, resolve_job_io, open_model
from bateia.operators.diff import diff_snapshots
from bateia.operators.shape import aggregate, project, union_all
from bateia.plans.loads import loaded_before, model_as_of
from bateia.plans.restating import (
    DELIVERIES,
    HEADERS,
    ITEMS,
    ORDER_COLUMNS,
    model_of_orders,
    order_mentions,
)
from bateia.sources.schemas import AUDIT_COLUMNS, LOADED_AT, SOURCE_FILE
from bateia.storage.warehouse import Warehouse


def source_file_lineage(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a lineage table with each item, header and delivery file's contribution to the sales fact.

    Use it to assess the impact of a bad file. `used_rows` counts the rows that reached the fact:
    all items, plus the highest-precedence header and delivery notice of each order that has items.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    rules = model.rules
    items = gold.with_revenue(
        refined.clean_items(model.raw(ITEMS), rules, AUDIT_COLUMNS), rules
    )
    headers = refined.clean_headers(model.raw(HEADERS), rules, AUDIT_COLUMNS)
    deliveries = refined.build_fact_logistics(
        model.raw(DELIVERIES), rules, AUDIT_COLUMNS
    )
    orders = (
        aggregate(
            items,
            ["order_id"],
            fact_rows=F.count("*"),
            net_revenue=money_sum("net_revenue"),
        )
        .join(
            _get_winning_source_file(headers, refined.HEADER_PRECEDENCE, HEADERS),
            "order_id",
            "left",
        )
        .join(
            _get_winning_source_file(deliveries, gold.DELIVERY_PRECEDENCE, DELIVERIES),
            "order_id",
            "left",
        )
    )
    contributions = [
        project(
            items,
            *AUDIT_COLUMNS,
            "net_revenue",
            source_table=F.lit(ITEMS),
            fact_rows=F.lit(1)
        ),
        project(headers, *AUDIT_COLUMNS, source_table=F.lit(HEADERS)),
        project(deliveries, *AUDIT_COLUMNS, source_table=F.lit(DELIVERIES)),
        orders.unpivot(
            ["fact_rows", "net_revenue"],
            [HEADERS, DELIVERIES],
            "source_table",
            SOURCE_FILE,
        ).dropna(),
    ]
    lineage = aggregate(
        union_all(contributions, fill_missing=True),
        ["source_table", F.col(SOURCE_FILE).alias("source_file")],
        last_loaded_at=F.max(LOADED_AT),
        loaded_rows=F.count(LOADED_AT),
        used_rows=F.count("fact_rows"),
        fact_rows=zero_if_null(F.sum("fact_rows")),
        net_revenue=money_sum("net_revenue"),
    )
    return warehouse.gold.write_table(lineage, "source_file_lineage")


def _get_winning_source_file(
    versions: DataFrame, precedence: Sequence[str], output_column: str
) -> DataFrame:
    """Return the source file of each order's highest-precedence row, breaking ties by the greatest file name."""
    return aggregate(
        versions,
        ["order_id"],
        **{output_column: F.max(F.struct(*precedence, SOURCE_FILE))[SOURCE_FILE]}
    )


def order_change_feed(
    spark: SparkSession, source: Source, since: date = date(2025, 12, 1)
) -> DataFrame:
    """Return the orders inserted or updated by loads on or after `since`, with their changed columns.

    Downstream copies of the order summary can apply these rows instead of doing a full reload.
    Resent rows, and rows with lower precedence than an earlier version, do not count as changes.
    The before and after snapshots are built only for the orders referenced by those loads.
    """
    model = open_model(spark, source)
    recent_loads = {
        name: model.raw(name).filter(~loaded_before(since)) for name in ORDER_COLUMNS
    }
    affected_model = model_of_orders(model, order_mentions(recent_loads))
    return diff_snapshots(
        model_as_of(affected_model, since).orders, affected_model.orders, ["order_id"]
    )
