"""Accumulating snapshot fact table that tracks each order's milestones across all its parcels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.kpis import first_issue
from bateia.functions.numbers import money_sum, zero_if_null
from bateia.layers.model import SalesModel, Source, resolve_job_io
from bateia.operators.shape import aggregate, project
from bateia.sources.schemas import LOADED_AT
from bateia.storage.warehouse import Warehouse


def gold_fct_order_lifecycle(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each order's stage, milestones and total freight, using every parcel's resolved carrier status.

    The sales fact table keeps one delivery per order, so it omits freight for additional parcels and can show
    an order as delivered while a parcel is still in transit. Here an order is LOST if any parcel is lost,
    and otherwise RETURNED if any parcel is returned, since both cases require follow-up.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    rules, outcome = model.rules, F.col("outcome")
    shipping_df = aggregate(
        _summarize_parcels(model),
        ["order_id"],
        parcels=F.count("*"),
        arrived=F.count_if(outcome == rules.delivered_status),
        returned=F.count_if(outcome == rules.returned_status),
        lost=F.count_if(outcome == rules.lost_status),
        freight=money_sum("shipping_cost"),
        first_dispatched_at=F.min("dispatched_at"),
        last_delivered_at=F.max(
            F.when(outcome == rules.delivered_status, F.col("delivered_at"))
        ),
    )
    support_df = aggregate(
        model.refined_fact_occurrences,
        ["order_id"],
        first_ticket_at=F.min("created_at"),
    )
    orders_df = model.order_totals.dropna(subset="order_id")

    is_complete = F.col("arrived") == F.col("parcels")
    stage_conditions = {
        "CANCELLED": F.col("is_cancelled") == 1,
        "AWAITING_DISPATCH": F.isnull("parcels"),
        "LOST": F.col("lost") > 0,
        "RETURNED": F.col("returned") > 0,
        "IN_TRANSIT": F.col("arrived") == 0,
        "PARTLY_DELIVERED": ~is_complete,
        "DELIVERED": is_complete,
    }
    lifecycle_df = project(
        orders_df.join(shipping_df, "order_id", "left").join(
            support_df, "order_id", "left"
        ),
        "order_id",
        "order_date",
        "first_dispatched_at",
        "last_delivered_at",
        "first_ticket_at",
        stage=first_issue(stage_conditions),
        days_to_dispatch=F.datediff("first_dispatched_at", "order_date"),
        days_to_complete=F.when(
            is_complete, F.datediff("last_delivered_at", "order_date")
        ),
        parcel_count=zero_if_null("parcels"),
        freight_total=zero_if_null("freight"),
        net_revenue="net_revenue",
    )
    return warehouse.gold.write_table(
        lifecycle_df, "gold_fct_order_lifecycle", evolve_schema=True
    )


def _summarize_parcels(model: SalesModel) -> DataFrame:
    """Return each parcel's `outcome`, latest non-null shipping cost, and dispatch and delivery timestamps.

    Terminal statuses override 'in transit' regardless of event order; the latest loaded one is used. An event with
    no known status counts as delivered if it has a delivery time, but never overrides a reported terminal status.
    """
    rules, cost = model.rules, F.col("shipping_cost")
    known_statuses = (
        rules.lost_status,
        rules.returned_status,
        rules.delivered_status,
        rules.in_transit_status,
    )
    # Match by prefix because some statuses have trailing tabs or non-breaking spaces.
    reported_status = first_issue(
        {
            status: F.col("delivery_status").startswith(status)
            for status in known_statuses
        }
    )
    inferred_status = F.when(
        F.isnull("delivered_at"), rules.in_transit_status
    ).otherwise(rules.delivered_status)
    outcome = F.coalesce(reported_status, inferred_status)
    precedence = F.struct(
        outcome != rules.in_transit_status,
        reported_status.isNotNull(),
        LOADED_AT,
        outcome,
    )
    return aggregate(
        model.refined_fact_logistics.dropna(subset="order_id"),
        ["order_id", "delivery_id"],
        outcome=F.max_by(outcome, precedence),
        shipping_cost=F.max_by(cost, F.struct(cost.isNotNull(), LOADED_AT, cost)),
        dispatched_at=F.min("dispatched_at"),
        delivered_at=F.max("delivered_at"),
    )
