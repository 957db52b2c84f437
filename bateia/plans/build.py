"""Persist the model's tables to their warehouse layers, validating them before publishing."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.errors import BateiaError
from bateia.layers.model import SalesModel
from bateia.operators.shape import project, union_all
from bateia.session import run_concurrently, cap_size_conf, tuned
from bateia.sources.audit import drop_audit_columns
from bateia.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

TASK_ITEMS = 250_000

# Spark sizes tasks by compressed bytes, and sales rows take about ten times as much space during a sort.
_TASK_BYTES = 16 << 20
_TASK_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_INITIAL_PARTITIONS_CONF_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


class GrainError(BateiaError):
    """A fact table was not published because its row count differs from its source's."""


@dataclass(frozen=True)
class TableSpec:
    """Storage and validation settings for a model table."""

    layer: str
    id_column: str
    evolve_schema: bool = True
    same_rows_as: str | None = None


TABLE_SPECS = {
    "refined_fact_sales": TableSpec(
        "refined", "order_id", same_rows_as="erp_order_items"
    ),
    "refined_fact_logistics": TableSpec("refined", "delivery_id"),
    "refined_fact_occurrences": TableSpec("refined", "ticket_id"),
    "refined_dim_products": TableSpec("refined", "product_code"),
    "refined_dim_clients": TableSpec("refined", "customer_id"),
    "refined_dim_regions": TableSpec("refined", "regional_code"),
    "refined_dim_sellers": TableSpec("refined", "seller_id"),
    "gold_fct_sales_master": TableSpec(
        "gold", "order_id", same_rows_as="refined_fact_sales"
    ),
    "gold_fct_customer_experience": TableSpec("gold", "ticket_id"),
    "gold_dim_locations": TableSpec("gold", "seller_id", evolve_schema=False),
    "gold_dim_products": TableSpec("gold", "product_id"),
    "gold_dim_calendar": TableSpec("gold", "date_key", evolve_schema=False),
    "gold_dim_sellers": TableSpec("gold", "seller_id"),
}
REFINED_TABLES = tuple(
    name for name, spec in TABLE_SPECS.items() if spec.layer == "refined"
)
GOLD_TABLES = tuple(name for name, spec in TABLE_SPECS.items() if spec.layer == "gold")


def get_table_layer(warehouse: Warehouse, name: str) -> Layer:
    """Return the warehouse layer that a model table belongs to."""
    return getattr(warehouse, TABLE_SPECS[name].layer)


def store_table(
    model: SalesModel, warehouse: Warehouse, name: str, run_id: str | None = None
) -> DataFrame:
    """Rebuild one table and return its stored business columns.

    The rebuild is skipped if this `run_id` has already published the table, so an interrupted run can resume.
    """
    spec = TABLE_SPECS[name]
    table = get_table_layer(warehouse, name).table(name)
    if run_id and table.progress().get("run") == run_id:
        return drop_audit_columns(table.read())
    with tasks_sized_for(model.spark, _item_count(model, spec)):
        staged = table.stage(model.derive(name), spec.evolve_schema)
    if spec.same_rows_as:
        dfs_to_count = [staged.rows, model.table(spec.same_rows_as)]
        written_count, expected_count = run_concurrently(
            model.spark, lambda df: df.count(), dfs_to_count
        )
        if written_count != expected_count:
            raise GrainError(
                f"{name} has {written_count} rows, but {spec.same_rows_as} has {expected_count}"
            )
        log.info(
            "%s: %d rows stored, as many as %s has",
            name,
            written_count,
            spec.same_rows_as,
        )
    return drop_audit_columns(table.publish(staged, {"run": run_id}))


def _item_count(model: SalesModel, spec: TableSpec) -> int:
    """Return the row count of the nearest stored upstream table with the same grain, or 0 if there is none."""
    source = spec.same_rows_as
    if source in TABLE_SPECS and source not in model.stored:
        return _item_count(model, TABLE_SPECS[source])
    return model.table(source).count() if source else 0


@contextmanager
def tasks_sized_for(spark: SparkSession, items: int) -> Iterator[None]:
    """Scale the task count with `items` to cap task size. Unlike a repartition, this lets Spark split a hot key."""
    if items <= TASK_ITEMS * spark.sparkContext.defaultParallelism:
        yield
        return
    baseline = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    with tuned(
        spark, _INITIAL_PARTITIONS_CONF_KEY, max(baseline, -(-items // TASK_ITEMS))
    ), ExitStack() as stack:
        for key in _TASK_SIZE_CONF_KEYS:
            stack.enter_context(cap_size_conf(spark, key, _TASK_BYTES))
        yield


def store_tables(
    model: SalesModel,
    warehouse: Warehouse,
    names: Iterable[str],
    run_id: str | None = None,
) -> SalesModel:
    """Rebuild the tables, refined before gold, and return a model that reads them from storage."""
    requested_tables = set(names)
    for layer, layer_tables in (
        (warehouse.refined, REFINED_TABLES),
        (warehouse.gold, GOLD_TABLES),
    ):
        tables_to_build = [name for name in layer_tables if name in requested_tables]
        run_concurrently(
            model.spark,
            lambda name: store_table(model, warehouse, name, run_id),
            tables_to_build,
        )
        model = model.reading(layer, tables_to_build)
    return model


def ensure_tables_stored(
    model: SalesModel, warehouse: Warehouse, names: Iterable[str]
) -> SalesModel:
    """Return a model that reads the tables from the warehouse, building any it does not already read from there."""
    missing_tables = [
        name
        for name in names
        if model.stored.get(name) != get_table_layer(warehouse, name)
    ]
    return store_tables(model, warehouse, missing_tables)


def count_table_rows(model: SalesModel, names: Iterable[str]) -> DataFrame:
    """Return the row count and distinct ID count of each table."""
    return union_all(
        project(
            model.table(name),
            table_name=F.lit(name),
            row_count=F.count("*"),
            distinct_ids=F.count_distinct(TABLE_SPECS[name].id_column),
        )
        for name in names
    )
