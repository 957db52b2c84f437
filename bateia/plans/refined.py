"""Jobs that rebuild the refined layer, per table or in full, and deduplicate orders and deliveries."""

from pyspark.sql import DataFrame, SparkSession

from bateia.layers.model import Source, resolve_job_io, open_model
from bateia.plans.build import (
    REFINED_TABLES,
    store_table,
    store_tables,
    count_table_rows,
)
from bateia.storage.warehouse import Warehouse


def refined_dim_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the nested product dump into a typed table with one row per product version."""
    return store_table(
        *resolve_job_io(spark, source, warehouse), "refined_dim_products"
    )


def refined_dim_clients(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep each customer's latest CRM row and normalize state values."""
    return store_table(*resolve_job_io(spark, source, warehouse), "refined_dim_clients")


def refined_dim_regions(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep the latest valid row per sales region and state, with normalized codes."""
    return store_table(*resolve_job_io(spark, source, warehouse), "refined_dim_regions")


def refined_dim_sellers(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean the seller list and add each seller's channel name."""
    return store_table(*resolve_job_io(spark, source, warehouse), "refined_dim_sellers")


def refined_fact_sales(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cast order item columns and join the latest order header, checking that no items are dropped or duplicated."""
    return store_table(*resolve_job_io(spark, source, warehouse), "refined_fact_sales")


def refined_fact_logistics(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the delivery notices and parse their freight costs and timestamps."""
    return store_table(
        *resolve_job_io(spark, source, warehouse), "refined_fact_logistics"
    )


def refined_fact_occurrences(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean the support tickets and parse their creation timestamps."""
    return store_table(
        *resolve_job_io(spark, source, warehouse), "refined_fact_occurrences"
    )


def dedupe_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate resent and corrected headers, keeping the most recently loaded one per order."""
    return open_model(spark, source).headers


def dedupe_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return one delivery notice per order, chosen by latest delivery time, then latest dispatch time."""
    return open_model(spark, source).deliveries


def refined_layer_build(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild all seven refined tables and return their row and distinct ID counts."""
    model = store_tables(*resolve_job_io(spark, source, warehouse), REFINED_TABLES)
    return count_table_rows(model, REFINED_TABLES)
