"""Incrementally update the sales tables and roll back faulty loads without a full rebuild."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.numbers import money_sum, zero_if_null
from bateia.layers.gold import FACT_COLUMNS
from bateia.layers.model import SalesModel, Source, resolve_job_io
from bateia.operators.joins import find_orphans, splittable_join
from bateia.operators.key_sets import KeySet
from bateia.operators.shape import aggregate, project, union_all
from bateia.plans.build import store_tables
from bateia.plans.ingest import withdrawn_table
from bateia.plans.loads import (
    loaded_after,
    loaded_before,
    loaded_between,
    pending_marks,
)
from bateia.plans.restating import (
    FACT,
    LAST_CHANGE,
    LOAD_DAYS_TABLE,
    ORDER_COLUMNS,
    ORDER_TABLES,
    last_changes,
    order_mentions,
    order_tables,
    raw_rows_of,
    restated_tables,
    take_in,
)
from bateia.session import run_concurrently
from bateia.sources.schemas import LOADED_AT
from bateia.storage.scratch import materialize
from bateia.storage.warehouse import Warehouse

_POST_UPDATE_COLUMNS = (
    "order_date",
    "customer_id",
    "seller_id",
    "carrier_name",
    "shipping_cost",
    "delivered_at",
)


def incremental_fct_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[date] = (date(2025, 11, 1), date(2025, 12, 1)),
    rebuild: bool = False,
) -> DataFrame:
    """Incrementally update the reporting sales fact table, restating only the orders affected by new loads.

    The refined sales and delivery tables are kept in sync. Pending loads are processed in batches: one up to
    each of the `cutoffs`, then the remainder. Data and checkpoints are committed together, so an interrupted
    run neither loses nor duplicates rows. If `rebuild` is set or another job has rebuilt a table, a full
    refresh runs as a single batch. Otherwise, reloaded raw tables are rejected.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    tables = order_tables(warehouse)
    source_dfs = {name: model.raw(name) for name in ORDER_COLUMNS}
    checkpoints = {name: table.progress().get("step") for name, table in tables.items()}
    full_refresh = rebuild or not all(
        isinstance(checkpoint, dict) for checkpoint in checkpoints.values()
    )
    committed, started = (
        ({}, {}) if full_refresh else (checkpoints[FACT], checkpoints[LOAD_DAYS_TABLE])
    )
    load_times = {
        name: _get_ingestion_timestamps(warehouse, name, df)
        for name, df in source_dfs.items()
    }
    pending = pending_marks(
        load_times, started, () if full_refresh and tables[FACT].exists() else cutoffs
    )
    for watermarks in pending if full_refresh else [started, *pending]:
        if full_refresh or watermarks != committed:
            snapshot = {
                name: df.filter(loaded_between(None, watermarks.get(name)))
                for name, df in source_dfs.items()
            }
            batch_dfs = {
                name: df.filter(loaded_after(committed.get(name)))
                for name, df in snapshot.items()
            }
            take_in(
                SalesModel(spark, snapshot.__getitem__, model.rules),
                warehouse,
                batch_dfs,
                watermarks,
                full_refresh,
            )
        committed, full_refresh = watermarks, False
    return project(tables[FACT].read(), *FACT_COLUMNS, last_change_at=LAST_CHANGE)


def _get_ingestion_timestamps(
    warehouse: Warehouse, name: str, df: DataFrame
) -> DataFrame:
    """Return a source's ingestion timestamps, including withdrawn rows so a rollback is not mistaken for a reload."""
    quarantine = warehouse.raw.table(withdrawn_table(name))
    return (
        df.select(LOADED_AT).union(quarantine.read().select(LOADED_AT))
        if quarantine.exists()
        else df
    )


def withdraw_faulty_loads(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    first_day: date = date(2025, 6, 2),
    last_day: date = date(2025, 6, 15),
) -> DataFrame:
    """Quarantine the items, headers and delivery events loaded in the date range, and restate their orders.

    Later loads are preserved, and headers and deliveries superseded by the faulty rows are restored. Returns
    a before-and-after comparison of each affected order. Missing tables are first built from the source.
    Affected orders are read from the quarantine, so an interrupted run is safe to retry.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    tables = order_tables(warehouse)
    missing_raw_tables = [
        name for name in ORDER_COLUMNS if not warehouse.raw.table(name).exists()
    ]
    run_concurrently(
        spark,
        lambda name: warehouse.raw.write_table(model.raw(name), name),
        missing_raw_tables,
    )
    missing_order_tables = [name for name in ORDER_TABLES if not tables[name].exists()]
    store_tables(
        SalesModel(spark, warehouse.raw.read_table, model.rules),
        warehouse,
        missing_order_tables,
    )

    is_faulty = ~loaded_before(first_day) & loaded_before(last_day + timedelta(days=1))
    faulty_dfs = run_concurrently(
        spark,
        lambda name: _quarantine_invalid_rows(warehouse, name, is_faulty),
        ORDER_COLUMNS,
    )
    order_refs_df = order_mentions(dict(zip(ORDER_COLUMNS, faulty_dfs)))
    orders_df = materialize(
        aggregate(order_refs_df, ["order_id"], withdrawn_rows=F.count("*"))
    )
    before_df = tables[FACT].read()
    if not orders_df.isEmpty():
        _rewrite_with_restated_orders(
            SalesModel(spark, warehouse.raw.read_table, model.rules),
            warehouse,
            orders_df,
        )
    return _compare_orders(orders_df, before_df, tables[FACT].read())


def _quarantine_invalid_rows(
    warehouse: Warehouse, name: str, is_faulty: Column
) -> DataFrame:
    """Move a raw table's faulty rows to quarantine and return all quarantined rows matching `is_faulty`."""
    table = warehouse.raw.table(name)
    quarantine = warehouse.raw.table(withdrawn_table(name))
    version, df = table.version(), table.read()
    if not (quarantine.exists() and df.filter(is_faulty).isEmpty()):
        faulty_df = df.filter(is_faulty)
        if quarantine.progress().get("from_version") == version.number:
            # A previous run quarantined rows from this version but was interrupted before deleting them.
            faulty_df = faulty_df.exceptAll(quarantine.read().select(*df.columns))
        quarantine.apply(faulty_df, {"from_version": version.number})
        table.replace(df.filter(~is_faulty.eqNullSafe(True)), progress=version.progress)
    return quarantine.read().filter(is_faulty)


def _rewrite_with_restated_orders(
    model: SalesModel, warehouse: Warehouse, orders_df: DataFrame
) -> None:
    """Restate the orders by rewriting each table, since an upsert cannot delete an order that has no rows left."""
    raw_dfs = {name: model.raw(name) for name in ORDER_COLUMNS}
    tables = order_tables(warehouse)
    affected_dfs = raw_rows_of(model, KeySet(orders_df, "order_id"))
    changes_df = last_changes(
        splittable_join(
            order_mentions(affected_dfs), orders_df, "order_id", "left_semi"
        )
    )
    filtered_model = SalesModel(model.spark, affected_dfs.__getitem__, model.rules)
    for name, restated_df in restated_tables(
        filtered_model, changes_df, raw_dfs
    ).items():
        version = tables[name].version()
        unaffected_df = find_orphans(
            tables[name].read().dropna(subset="order_id"), orders_df, "order_id"
        )
        combined_df = union_all([unaffected_df, restated_df], fill_missing=True)
        tables[name].replace(
            combined_df,
            partition_by=version.parts[0].partition_by,
            progress=version.progress,
        )


def _compare_orders(
    orders_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    def summarize(
        fact_df: DataFrame, suffix: str, attributes: Sequence[str] = ()
    ) -> DataFrame:
        affected_df = splittable_join(
            fact_df, orders_df, "order_id", "left_semi", null_safe=True
        )
        measures = {
            f"items_{suffix}": F.count("*"),
            f"revenue_{suffix}": F.sum("net_revenue"),
        }
        return aggregate(affected_df, ["order_id", *attributes], **measures)

    return aggregate(
        union_all(
            [
                orders_df,
                summarize(before_df, "before"),
                summarize(after_df, "after", _POST_UPDATE_COLUMNS),
            ],
            fill_missing=True,
        ),
        ["order_id"],
        **{
            name: zero_if_null(F.sum(name))
            for name in ("withdrawn_rows", "items_before", "items_after")
        },
        **{name: money_sum(name) for name in ("revenue_before", "revenue_after")},
        **{name: F.max(name) for name in _POST_UPDATE_COLUMNS},
    )
