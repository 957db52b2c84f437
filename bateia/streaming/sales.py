"""Streaming jobs that maintain sales tables from order items and headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.numbers import money_sum
from bateia.functions.text import normalize_text
from bateia.layers import gold, refined
from bateia.layers.model import open_model
from bateia.operators.dedupe import dedupe
from bateia.operators.joins import attach_lookup, drop_orphans, splittable_join
from bateia.operators.shape import aggregate, project, union_all
from bateia.sources.audit import drop_audit_columns
from bateia.sources.schemas import LOADED_AT, SOURCE_FILE
from bateia.storage.scratch import materialized
from bateia.storage.tables import Table
from bateia.storage.warehouse import Warehouse
from bateia.streaming.batches import MicroBatch, StreamOptions, run_batches

_ARRIVAL_BATCH_ID = "_arrived_in_batch"


def stream_fact_sales(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Build the refined sales fact table from streamed items and headers, which may arrive in either order.

    Items are written immediately with the highest-precedence header so far, if any. When an order's
    header changes, only the affected items are rewritten.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    headers = Table(
        warehouse.refined,
        "streamed_order_headers",
        ["order_id"],
        refined.HEADER_PRECEDENCE,
    )
    # The key includes the arrival batch ID, so adding an item to an order does not rewrite its earlier items.
    sales = Table(
        warehouse.refined, "streamed_fact_sales", ["order_id", _ARRIVAL_BATCH_ID]
    )

    def process_batch(batch: MicroBatch) -> None:
        items_df = refined.clean_items(
            batch.rows.filter(~F.col("is_header")), options.rules
        )
        headers_df = refined.clean_headers(
            batch.rows.filter("is_header"), options.rules
        ).dropna(subset="order_id")
        if batch.is_new_to(headers):
            headers.apply(
                dedupe(headers_df, ["order_id"], refined.HEADER_PRECEDENCE),
                batch.progress,
            )
        if batch.is_new_to(sales):
            _update_sales(
                sales,
                headers,
                items_df.withColumn(_ARRIVAL_BATCH_ID, F.lit(batch.number)),
                batch,
            )

    streams = [
        options.extract(spark, source, "erp_order_items").withColumn(
            "is_header", F.lit(False)
        ),
        options.extract(spark, source, "erp_order_headers").withColumn(
            "is_header", F.lit(True)
        ),
    ]
    run_batches(
        union_all(streams, fill_missing=True).drop(SOURCE_FILE),
        sales,
        process_batch,
        options,
    )
    return drop_audit_columns(sales.read())


def _update_sales(
    sales: Table, headers: Table, new_items_df: DataFrame, batch: MicroBatch
) -> None:
    """Insert the batch's items and update existing items whose header is missing or stale."""
    header = F.struct(*refined.HEADER_COLUMNS)
    headers_df = project(headers.read(), "order_id", header=header)
    if not sales.exists():
        sales.apply(
            _to_sales_rows(attach_lookup(new_items_df, headers_df, "order_id")),
            batch.progress,
        )
        return
    batch_keys_df = project(batch.rows, order_id=normalize_text("order_id"))
    # Materialize so Spark knows the headers' size and can broadcast a small batch instead of shuffling the fact table.
    with materialized(
        sales.spark, drop_orphans(headers_df, batch_keys_df, "order_id")
    ) as matched_headers_df:
        is_stale = ~F.col("has_header") | (header != F.col("header"))
        updates_df = splittable_join(
            sales.read(), matched_headers_df, "order_id", "inner"
        ).filter(is_stale)
        inserts_df = attach_lookup(new_items_df, matched_headers_df, "order_id")
        sales.apply(
            _to_sales_rows(inserts_df).unionByName(_to_sales_rows(updates_df)),
            batch.progress,
        )


def _to_sales_rows(items_df: DataFrame) -> DataFrame:
    has_header = F.col("header").isNotNull()
    return project(
        items_df,
        "order_id",
        "header.*",
        *refined.ITEM_COLUMNS,
        _ARRIVAL_BATCH_ID,
        has_header=has_header
    )


def stream_category_revenue(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally aggregate item counts, cancellations and net revenue by load date and product category.

    Each batch is pre-aggregated by product before joining the product dimension. The totals table has
    only one row per date and category, so it is overwritten in full.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    totals = warehouse.gold.table("streamed_category_revenue")
    categories_df = open_model(spark, source, options.rules).products.select(
        "product_id", "category"
    )
    agg_exprs = {
        "item_count": F.sum("item_count"),
        "cancelled_items": F.sum("cancelled_items"),
        "net_revenue": money_sum("net_revenue"),
    }

    def update_totals(batch: MicroBatch) -> None:
        if batch.is_new_to(totals):
            product_totals_df = aggregate(
                batch.rows, ["load_date", "product_id"], **agg_exprs
            )
            subtotals_df = attach_lookup(
                product_totals_df, categories_df, "product_id"
            ).drop("product_id")
            if totals.exists():
                subtotals_df = subtotals_df.unionByName(totals.read())
            totals.replace(
                aggregate(subtotals_df, ["load_date", "category"], **agg_exprs),
                progress=batch.progress,
            )

    items_df = refined.clean_items(
        options.extract(spark, source, "erp_order_items"), options.rules
    )
    item_metrics_df = project(
        gold.with_revenue(items_df, options.rules),
        "product_id",
        "net_revenue",
        load_date=F.to_date(LOADED_AT),
        item_count=F.lit(1),
        cancelled_items="is_cancelled",
    )
    run_batches(item_metrics_df, totals, update_totals, options)
    return totals.read()
