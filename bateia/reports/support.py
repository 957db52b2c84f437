"""Support ticket reports. Tickets are aggregated per order before joining to sales, to avoid join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.numbers import money_sum, share
from bateia.functions.text import clean_str
from bateia.layers.gold import aggregate_by_order
from bateia.layers.model import Source, open_model
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import aggregate, union_all
from bateia.sources.schemas import LOADED_AT


def ticket_revenue_at_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate tickets, affected orders and revenue at risk by occurrence type and severity."""
    model = open_model(spark, source)
    tickets = model.gold_fct_customer_experience
    group_columns = ["occurrence_type", "severity"]
    ticket_orders = (
        tickets.filter(F.col("order_id").isNotNull())
        .select(*group_columns, "order_id")
        .distinct()
    )
    order_totals = attach_lookup(
        ticket_orders, aggregate_by_order(model.items), "order_id"
    )
    return aggregate(
        union_all(
            [order_totals, tickets.select(*group_columns, "ticket_id").distinct()],
            fill_missing=True,
        ),
        group_columns,
        ticket_count=F.count("ticket_id"),
        order_count=F.count("item_count"),
        unmatched_orders=F.count("order_id") - F.count("item_count"),
        revenue_at_risk=money_sum("net_revenue"),
        cancelled_value=money_sum(F.col("gross_value") - F.col("net_revenue")),
    )


def delay_ticket_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often orders have a ticket or a critical ticket, by carrier and delivery class."""
    model = open_model(spark, source)
    ticket_flags = aggregate(
        model.gold_fct_customer_experience,
        ["order_id"],
        has_critical=F.max("is_critical"),
    )
    delivery_class = (
        F.when(F.col("is_delayed") == 1, "DELAYED")
        .when(F.col("lead_time_days") >= 0, "ON_TIME")
        .otherwise("UNKNOWN")
    )
    return aggregate(
        model.orders.join(ticket_flags, "order_id", "left"),
        ["carrier_name", delivery_class.alias("delivery_class")],
        order_count=F.count("*"),
        orders_with_ticket=F.count("has_critical"),
        orders_with_critical=F.count_if(F.col("has_critical") == 1),
        ticket_rate=share(F.count("has_critical"), F.count("*")),
    )


def ticket_resolution_times(spark: SparkSession, source: Source) -> DataFrame:
    """Report open tickets and days to close, grouped by each ticket's latest occurrence type and severity.

    The support system provides no close timestamp, so the close date is the day the ticket was first
    ingested with a closed status. If that precedes its creation date, it is excluded from the durations.
    """
    model = open_model(spark, source)
    group_columns = {
        name: clean_str(name, model.rules.missing_label)
        for name in ("occurrence_type", "severity")
    }
    is_closed = F.col("ticket_status") == model.rules.closed_ticket_status
    tickets = aggregate(
        model.refined_fact_occurrences.dropna(subset="ticket_id").withColumns(
            group_columns
        ),
        ["ticket_id"],
        latest=F.max(F.struct(LOADED_AT, *group_columns)),
        opened_at=F.min("created_at"),
        closed_at=F.min(F.when(is_closed, F.col(LOADED_AT))),
    )
    elapsed_days = F.datediff("closed_at", "opened_at")
    is_open = F.isnull("closed_at")
    days_to_close = F.when(elapsed_days >= 0, elapsed_days)
    return aggregate(
        tickets.select("latest.*", "opened_at", "closed_at"),
        list(group_columns),
        ticket_count=F.count("*"),
        open_tickets=F.count_if(is_open),
        oldest_open_since=F.min(F.when(is_open, F.col("opened_at"))),
        avg_days_to_close=F.avg(days_to_close),
        max_days_to_close=F.max(days_to_close),
    )
