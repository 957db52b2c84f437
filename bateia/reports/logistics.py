"""Carrier reports: SLA performance, in-transit orders and transit times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bateia.functions.numbers import TOTAL_TYPE, money_sum, share
from bateia.functions.times import hours_between
from bateia.layers.model import Source, open_model
from bateia.operators.calendar import forward_fill_daily
from bateia.operators.shape import aggregate, alias_columns
from bateia.storage.scratch import materialize


def carrier_sla_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order count, freight, delay rate and lead times per carrier, shipping mode and dispatch month.

    Null and negative lead times are excluded from the lead time and delay metrics. Exact quantiles are
    computed from a histogram of whole days, so no task has to hold all of a carrier's orders.
    """
    model = open_model(spark, source)
    group_keys = ["carrier_name", "shipping_mode", "dispatch_month"]
    days = F.col("days")
    orders = F.col("orders")
    dispatched = model.orders.filter(F.col("dispatched_at").isNotNull()).withColumns(
        {
            "dispatch_month": F.trunc(F.to_date("dispatched_at"), "month"),
            "days": F.when(F.col("lead_time_days") >= 0, F.col("lead_time_days")),
        }
    )
    histogram = aggregate(
        dispatched,
        [*group_keys, "days"],
        orders=F.count("*"),
        freight=F.sum("shipping_cost"),
    )
    measured_orders = F.when(days.isNotNull(), orders).otherwise(0)
    window = Window.partitionBy(*group_keys)
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum(measured_orders).over(window.orderBy(days)),
            "of": F.sum(measured_orders).over(window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("of") * percent, days))

    delayed_orders = F.sum(F.when(days > model.rules.sla_days, orders).otherwise(0))
    return aggregate(
        cumulative_histogram,
        group_keys,
        order_count=F.sum(orders),
        freight_total=money_sum("freight"),
        measured_orders=F.sum(measured_orders),
        delayed_orders=delayed_orders,
        delay_rate=share(delayed_orders, F.sum(measured_orders)),
        avg_lead_days=share(F.sum(days * orders), F.sum(measured_orders)),
        median_lead_days=compute_percentile(50),
        p90_lead_days=compute_percentile(90),
    )


def deliveries_in_transit_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily in-transit order counts, orders past the SLA and in-transit value per carrier.

    To avoid exploding each order into one row per transit day, emit dispatch, overdue and delivery
    events, aggregate their deltas by day, and take a running total.
    """
    model = open_model(spark, source)
    rules = model.rules
    dispatch_date = F.to_date("dispatched_at")
    delivery_date = F.to_date("delivered_at")
    overdue_date = F.date_add(dispatch_date, rules.sla_days + 1)

    def flag_undelivered_on(day: Column) -> Column:
        return F.coalesce(delivery_date > day, F.lit(True)).cast("int")

    def build_event(day: Column, orders: Column, overdue: Column) -> Column:
        clamped_day = F.when(
            day < rules.calendar_start, rules.calendar_start
        ).otherwise(day)
        return F.struct(*alias_columns(day=clamped_day, orders=orders, overdue=overdue))

    in_transit_flag = flag_undelivered_on(dispatch_date)
    overdue_flag = flag_undelivered_on(overdue_date)
    event_array = F.array(
        build_event(dispatch_date, orders=in_transit_flag, overdue=F.lit(0)),
        build_event(overdue_date, orders=F.lit(0), overdue=overdue_flag),
        build_event(delivery_date, orders=-in_transit_flag, overdue=-overdue_flag),
    )
    dispatched = model.orders.filter(dispatch_date.isNotNull())
    events = dispatched.select(
        "carrier_name",
        "net_revenue",
        dispatch_date.alias("sent"),
        F.inline(event_array),
    )
    daily_deltas = materialize(
        aggregate(
            events,
            ["carrier_name", "day"],
            in_transit=F.sum("orders"),
            overdue=F.sum("overdue"),
            value_in_transit=money_sum(F.col("orders") * F.col("net_revenue")),
            last_sent=F.max("sent"),
        )
    )
    last_day = daily_deltas.agg(
        F.least(F.max("last_sent"), F.lit(rules.calendar_end))
    ).scalar()
    window = Window.partitionBy("carrier_name").orderBy("day")
    running_totals = (
        daily_deltas.withColumn("last_day", last_day)
        .filter(F.col("day") <= F.col("last_day"))
        .withColumns(
            {
                name: F.sum(name).over(window)
                for name in ("in_transit", "overdue", "value_in_transit")
            }
        )
    )
    daily_totals = forward_fill_daily(
        running_totals, ["carrier_name"], "day", until=F.col("last_day")
    ).filter(F.col("in_transit") > 0)
    return daily_totals.select(
        "carrier_name",
        "date_key",
        "in_transit",
        "overdue",
        F.col("value_in_transit").cast(TOTAL_TYPE),
    )


def approx_transit_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 transit hours per carrier and mode, with a relative rank error of `1 / accuracy`."""
    completed = open_model(spark, source).deliveries.filter(
        F.col("delivered_at") >= F.col("dispatched_at")
    )
    hours = hours_between("dispatched_at", "delivered_at")
    summary = aggregate(
        completed,
        ["carrier_name", "shipping_mode"],
        delivery_count=F.count("*"),
        hours=F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy),
    )
    quantiles = {
        name: F.col("hours")[index]
        for index, name in enumerate(("p50_hours", "p90_hours", "p99_hours"))
    }
    return summary.withColumns(quantiles).drop("hours")
