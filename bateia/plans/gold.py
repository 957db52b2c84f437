"""Jobs that rebuild the star schema, table by table or as a whole. Each returns what it stored."""

from pyspark.sql import DataFrame, SparkSession

from bateia.layers.gold import build_dim_clients_gold
from bateia.layers.model import Source, resolve_job_io
from bateia.operators.shape import union_all
from bateia.plans.build import (
    GOLD_TABLES,
    REFINED_TABLES,
    ensure_tables_stored,
    store_table,
    store_tables,
    count_table_rows,
)
from bateia.sources.audit import drop_audit_columns
from bateia.storage.warehouse import Warehouse

# The reporting view has no customer attributes, so the customer dimension is built by a separate job.
GOLD_INPUTS = tuple(name for name in REFINED_TABLES if name != "refined_dim_clients")


def gold_dim_locations(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the location dimension, pairing each seller with every state in the seller's region."""
    return store_table(*resolve_job_io(spark, source, warehouse), "gold_dim_locations")


def gold_dim_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the product hierarchy, filling missing attributes with a placeholder."""
    return store_table(*resolve_job_io(spark, source, warehouse), "gold_dim_products")


def gold_dim_calendar(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one row per day of the reporting period, with its year, month and quarter."""
    return store_table(*resolve_job_io(spark, source, warehouse), "gold_dim_calendar")


def gold_dim_clients(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the customer dimension, with inferred members for order and ticket customers not yet in the CRM."""
    model, warehouse = resolve_job_io(spark, source, warehouse)
    customer_ids_df = union_all(
        df.select("customer_id")
        for df in (model.headers, model.refined_fact_occurrences)
    )
    clients_df = build_dim_clients_gold(
        model.refined_dim_clients, customer_ids_df, model.rules
    )
    return warehouse.gold.write_table(
        clients_df, "gold_dim_clients", evolve_schema=True
    )


def gold_dim_sellers(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the stored refined seller table unchanged."""
    model, warehouse = resolve_job_io(spark, source, warehouse)
    ensure_tables_stored(model, warehouse, ["refined_dim_sellers"])
    return drop_audit_columns(
        warehouse.refined.publish_table(
            "refined_dim_sellers", warehouse.gold, "gold_dim_sellers"
        )
    )


def gold_fct_sales_master(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the sales fact table: one row per order item, with its delivery, lead time and net revenue."""
    return store_table(
        *resolve_job_io(spark, source, warehouse), "gold_fct_sales_master"
    )


def gold_fct_customer_experience(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the support fact table: one row per ticket state, with a critical severity flag."""
    return store_table(
        *resolve_job_io(spark, source, warehouse), "gold_fct_customer_experience"
    )


def gold_layer_build(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the six gold tables from the stored refined tables and return their row and distinct ID counts."""
    model, warehouse = resolve_job_io(spark, source, warehouse)
    model = store_tables(
        ensure_tables_stored(model, warehouse, GOLD_INPUTS), warehouse, GOLD_TABLES
    )
    return count_table_rows(model, GOLD_TABLES)
