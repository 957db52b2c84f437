"""Revenue reports by region, channel, category and time.

These reports match the reporting view, but aggregate before joining the dimensions,
so the joins process totals instead of individual items.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bateia.functions.kpis import flag_above, lead_time_days, safe_ratio
from bateia.functions.numbers import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    money_sum,
    share,
    zero_if_null,
)
from bateia.layers.model import SalesModel, Source, open_model
from bateia.operators.calendar import forward_fill_daily, date_parts
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import aggregate, alias_columns, project

CUBE_DIMENSIONS = ("year", "channel_name", "region_name", "category")


def order_period(model: SalesModel, *parts: str) -> list[Column]:
    """Return date parts of `order_date`, such as year and quarter. They are null outside the calendar range."""
    attributes = date_parts(
        F.when(model.in_calendar("order_date"), F.col("order_date"))
    )
    return [attributes[part].alias(part) for part in parts]


def revenue_by_region_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate items, orders, gross and net revenue by sales region and quarter, counting each item once."""
    model = open_model(spark, source)
    revenue_aggs = {
        "gross_value": money_sum("gross_value"),
        "net_revenue": money_sum("net_revenue"),
    }
    by_seller = aggregate(
        model.order_totals,
        ["seller_id", *order_period(model, "year", "quarter")],
        item_count=F.sum("item_count"),
        order_count=F.count("order_id"),
        **revenue_aggs,
    )
    return aggregate(
        attach_lookup(by_seller, model.sellers, "seller_id"),
        ["region_name", "year", "quarter"],
        item_count=F.sum("item_count"),
        order_count=F.sum("order_count"),
        **revenue_aggs,
    )


def sales_kpi_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build the dashboard KPI cube over year, channel, region and category, including all subtotals.

    `total_level` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in that order). The cube runs
    on rows pre-aggregated to its finest grain, which avoids expanding every item or order sixteen times.
    """
    item_count = F.sum("item_count")
    cube = _aggregate_base_kpis(open_model(spark, source)).cube(*CUBE_DIMENSIONS)
    measures = {
        "item_count": item_count,
        "order_count": F.when(
            F.grouping("category") == 1, F.sum("orders_once")
        ).otherwise(F.sum("orders")),
        "quantity": zero_if_null(F.sum("quantity")),
        "net_revenue": money_sum("net_revenue"),
        "cancel_rate": share(F.sum("cancelled"), item_count),
        "delay_rate": share(F.sum("delayed"), item_count),
        "avg_ticket": F.try_divide(
            money_sum("ticket_total"), F.sum("ticket_items")
        ).cast(AMOUNT_TYPE),
    }
    totals = cube.agg(
        *alias_columns(total_level=F.grouping_id().cast("int"), **measures)
    )
    return totals.select("total_level", *CUBE_DIMENSIONS, *measures)


def _aggregate_base_kpis(model: SalesModel) -> DataFrame:
    """Compute additive measures by year, channel, region and category.

    An order has one year, channel and region, but may span several categories. `orders` counts it in
    each category, while `orders_once` counts it only in the first, for totals across categories.
    """
    ticket_value = safe_ratio("total_item_value", "quantity")
    measures = {
        "item_count": F.count("*"),
        "quantity": F.sum("quantity"),
        "net_revenue": F.sum("net_revenue"),
        "cancelled": F.sum("is_cancelled"),
        "ticket_total": F.sum(ticket_value),
        "ticket_items": F.count(ticket_value),
    }
    # Stored sales already include header and delivery columns, which may be older than the raw layer's.
    is_stored = not model.stored.keys().isdisjoint(
        {"refined_fact_sales", "gold_fct_sales_master"}
    )
    items = attach_lookup(
        model.gold_fct_sales_master if is_stored else model.items,
        model.products,
        "product_id",
    )
    order_columns = (
        ["order_date", "seller_id", "dispatched_at", "delivered_at"]
        if is_stored
        else []
    )
    # This reduces even the largest order to one row per category, and the following steps share one shuffle.
    order_parts = aggregate(
        items, ["order_id", "category", *order_columns], **measures
    ).withColumn(
        "part", F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
    )
    if not is_stored:
        order_parts = order_parts.join(model.headers, "order_id", "left").join(
            model.deliveries, "order_id", "left"
        )
    is_delayed = flag_above(
        lead_time_days("dispatched_at", "delivered_at"), model.rules.sla_days
    )
    return aggregate(
        attach_lookup(order_parts, model.sellers, "seller_id").select(
            "*", *order_period(model, "year")
        ),
        CUBE_DIMENSIONS,
        orders=F.count("order_id"),
        orders_once=F.count_if(F.col("order_id").isNotNull() & (F.col("part") == 1)),
        delayed=F.sum(is_delayed * F.col("item_count")),
        **{name: F.sum(name) for name in measures},
    )


def monthly_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly net revenue per channel, with year-to-date totals and MoM and YoY growth."""
    model = open_model(spark, source)
    by_seller = aggregate(
        model.order_totals.filter(model.in_calendar("order_date")),
        ["seller_id", *order_period(model, "year", "month")],
        net_revenue=money_sum("net_revenue"),
    )
    monthly = aggregate(
        attach_lookup(by_seller, model.sellers, "seller_id"),
        ["channel_name", "year", "month"],
        net_revenue=money_sum("net_revenue"),
    )

    def growth(lag_months: int) -> Column:
        window = Window.partitionBy("channel_name").orderBy(
            F.col("year") * 12 + F.col("month")
        )
        prior_revenue = F.max("net_revenue").over(
            window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(
            prior_revenue > 0,
            share(F.col("net_revenue") - prior_revenue, prior_revenue),
        )

    year_to_date = F.sum("net_revenue").over(
        Window.partitionBy("channel_name", "year").orderBy("month")
    )
    return project(
        monthly,
        "*",
        ytd_revenue=year_to_date.cast(TOTAL_TYPE),
        mom_growth=growth(1),
        yoy_growth=growth(12),
    )


def daily_category_revenue(model: SalesModel) -> DataFrame:
    """Aggregate item count and net revenue by product category and order date."""
    sales = attach_lookup(model.sales, model.products, "product_id")
    return aggregate(
        sales,
        ["category", "order_date"],
        item_count=F.count("*"),
        net_revenue=money_sum("net_revenue"),
    )


def daily_revenue_rolling(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily revenue per category with rolling 7-day and 28-day totals, zero-filling days without sales."""
    model = open_model(spark, source)
    daily_sales = daily_category_revenue(model).filter(model.in_calendar("order_date"))
    date_range = F.lit(model.rules.calendar_start), F.lit(model.rules.calendar_end)
    has_sales = F.col("date_key") == F.col("order_date")
    zero_filled = project(
        forward_fill_daily(daily_sales, ["category"], "order_date", *date_range),
        "category",
        "date_key",
        **{
            name: F.when(has_sales, F.col(name)).otherwise(0)
            for name in ("item_count", "net_revenue")
        },
    )

    def rolling_sum(window_days: int) -> Column:
        window = (
            Window.partitionBy("category")
            .orderBy("date_key")
            .rowsBetween(1 - window_days, 0)
        )
        return F.sum("net_revenue").over(window).cast(TOTAL_TYPE)

    return project(
        zero_filled, "*", revenue_7d=rolling_sum(7), revenue_28d=rolling_sum(28)
    )
