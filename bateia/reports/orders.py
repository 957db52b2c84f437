"""Reports at order grain, where freight and delays are counted once per order rather than per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.kpis import flag
from bateia.functions.numbers import (
    AMOUNT_TYPE,
    CENT,
    money_sum,
    multiply_divide,
    zero_if_null,
)
from bateia.layers.model import Source, open_model
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import aggregate, project
from bateia.operators.windows import (
    MAX_GROUP_ROWS,
    GroupWindows,
    SlicedWindows,
    apply_group_windows,
)
from bateia.storage.scratch import materialize


def order_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order that has items, with its header, delivery, totals, and cancelled and delayed flags."""
    return open_model(spark, source).orders


def freight_allocation(
    spark: SparkSession, source: Source, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Allocate each order's freight to its products pro rata by value, preserving the total to the cent.

    Uses the largest remainder method: allocations are rounded down and leftover cents go to the
    largest remainders. Freight on a zero-value order is split evenly.
    """
    model = open_model(spark, source)
    freight = project(
        model.deliveries,
        "order_id",
        cents=(F.col("shipping_cost") * 100).cast("bigint"),
    )

    def allocate(items: DataFrame, order_windows: GroupWindows) -> DataFrame:
        value = F.col("total_item_value")
        lines = aggregate(
            items,
            ["order_id", "product_id"],
            item_value=money_sum(F.when(value > 0, value)),
        )
        return _allocate_freight(
            order_windows.attach(lines, freight).fillna(0, "cents"), order_windows
        )

    order_items = model.items.dropna(subset="order_id").select(
        "order_id", "product_id", "total_item_value"
    )
    return apply_group_windows(order_items, ["order_id"], allocate, max_group_rows)


def _allocate_freight(lines: DataFrame, order_windows: GroupWindows) -> DataFrame:
    value_cents = (F.col("item_value") * 100).cast("decimal(28,0)")
    lines_with_totals = order_windows.totals(
        lines, order_value=value_cents, products=F.lit(1)
    )
    has_value = F.col("order_value") > 0
    weighted = lines_with_totals.withColumns(
        {
            "weight": F.when(has_value, value_cents).otherwise(1),
            "all_weights": F.when(
                has_value, F.col("order_value").cast("decimal(28,0)")
            ).otherwise(F.col("products")),
        }
    )
    base_cents, remainder = multiply_divide(
        F.abs("cents"), F.col("weight"), F.col("all_weights")
    )
    allocations = project(
        weighted, *lines.columns, share=base_cents, priority=-remainder
    )
    ranked = order_windows.running(
        order_windows.totals(allocations, shared=F.col("share")),
        ["priority", "product_id"],
        place=F.lit(1),
    )
    allocated_cents = F.col("share") + flag(
        F.col("place") <= F.abs("cents") - F.col("shared")
    )
    signed_cents = F.when(F.col("cents") < 0, -allocated_cents).otherwise(
        allocated_cents
    )
    return project(
        ranked,
        "order_id",
        "product_id",
        "item_value",
        allocated_freight=(signed_cents * F.lit(CENT)).cast(AMOUNT_TYPE),
    )


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's order and customer counts, revenue, cancellation and delay rates, and regional rank."""
    model = open_model(spark, source)
    seller_metrics = aggregate(
        model.orders,
        ["seller_id"],
        order_count=F.count("*"),
        customer_count=F.count_distinct("customer_id"),
        net_revenue=money_sum("net_revenue"),
        cancel_rate=F.avg("is_cancelled"),
        delay_rate=F.avg("is_delayed"),
    )
    zero_filled = {
        name: zero_if_null(name)
        for name in ("order_count", "customer_count", "net_revenue")
    }
    scorecard = materialize(
        model.sellers.drop("state")
        .join(seller_metrics, "seller_id", "left")
        .withColumns(zero_filled)
    )

    # There are only a few large regions, so avoid sorting an entire region in a single task when ranking.
    rank_keys = ["region_name", "net_revenue"]
    tie_counts = aggregate(scorecard, rank_keys, tied=F.count("*"))
    running_counts = SlicedWindows(["region_name"]).running(
        tie_counts, [-F.col("net_revenue")], through=F.col("tied")
    )
    ranks = project(
        running_counts, *rank_keys, region_rank=F.col("through") - F.col("tied") + 1
    )
    return attach_lookup(scorecard, ranks, rank_keys, null_safe=True)
