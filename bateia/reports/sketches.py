"""Approximate reports that use fixed-size sketches where an exact result would shuffle every key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.layers.model import Source, resolve_job_io, open_model
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import aggregate, alias_columns, project
from bateia.storage.warehouse import Warehouse

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

# A frequent-items sketch with this many entries has an error below 0.05% of the row count.
TRACKED_KEYS = 10_000
MERGE_GROUPS = 64


def approx_active_customers(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct buyers per channel for each month, each year and 'ALL'.

    Stores one HyperLogLog sketch per channel and month. Longer periods are computed by unioning
    the stored sketches, without rescanning the sales.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    purchases = model.sales.filter(model.is_purchase()).dropna(subset="customer_id")
    monthly_sketches = aggregate(
        attach_lookup(purchases, model.sellers, "seller_id"),
        ["channel_name", *alias_columns(month=F.trunc("order_date", "month"))],
        item_count=F.count("*"),
        # Hash the ID first: the sketch ignores empty strings, which are valid customer IDs.
        customers=F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_PRECISION),
    )
    stored_sketches = warehouse.gold.write_table(
        monthly_sketches, "active_customer_sketches"
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("ALL")
    )
    return aggregate(
        stored_sketches.withColumn("period", F.explode(periods)),
        ["channel_name", "period"],
        item_count=F.sum("item_count"),
        approx_customers=F.hll_sketch_estimate(F.hll_union_agg("customers")),
    )


def approx_dominant_keys(
    spark: SparkSession, source: Source, min_share: float = 0.0075
) -> DataFrame:
    """Find the products, customers and sellers whose estimated share of sold items is at least `min_share`.

    These are the hot keys in fact table joins. A single pass builds a frequent-items sketch per task.
    The sketches are merged in two stages so that no task receives all of them.
    """
    key_columns = ["product_id", "customer_id", "seller_id"]
    keys = open_model(spark, source).refined_fact_sales.unpivot(
        [], key_columns, "key_column", "key"
    )
    partial_sketches = aggregate(
        keys.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS),
        ["key_column", "merge_group"],
        rows=F.count("*"),
        summary=F.call_function(
            "approx_top_k_accumulate", F.col("key"), F.lit(TRACKED_KEYS)
        ),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), F.lit(TRACKED_KEYS)
    )
    top_keys = aggregate(
        partial_sketches,
        ["key_column"],
        total_rows=F.sum("rows"),
        top=F.call_function(
            "approx_top_k_estimate",
            merged_sketch,
            F.lit(min(int(2 / min_share), TRACKED_KEYS)),
        ),
    )
    estimates = project(
        top_keys.select("*", F.inline("top")),
        "key_column",
        key_value="item",
        approx_rows="count",
        total_rows="total_rows",
    )
    return estimates.filter(
        F.col("key_value").isNotNull()
        & (F.col("approx_rows") >= F.col("total_rows") * min_share)
    )
