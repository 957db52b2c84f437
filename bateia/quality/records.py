"""Row-level data quality jobs that detect, quarantine or repair invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.kpis import all_issues, first_issue
from bateia.functions.numbers import (
    parse_decimal,
    parse_decimal_comma,
    parse_int,
    parse_formatted_amount,
)
from bateia.functions.text import empty_to_null, is_missing, normalize_text
from bateia.layers.model import Source, resolve_job_io, open_model
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import project
from bateia.sources.schemas import FEED_SCHEMAS, SOURCE_FILE
from bateia.storage.warehouse import Warehouse


def dq_quarantine_order_items(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split raw order items into accepted and quarantine tables, and return the quarantined rows.

    An item is quarantined if it has a missing key, no matching header, or a number that the refined
    layer cannot parse. Every failed check is recorded in `reasons`.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    order_key = normalize_text("order_id")
    header_keys = project(
        model.raw("erp_order_headers"), order_key=order_key, has_header=F.lit(True)
    ).distinct()
    items = model.raw("erp_order_items")
    is_order_id_missing = is_missing("order_id", blank=True)
    checks = {
        "NO_ORDER_ID": is_order_id_missing,
        "NO_HEADER": ~is_order_id_missing & F.col("has_header").isNull(),
        "NO_PRODUCT": is_missing("product_code", blank=True),
        "BAD_QUANTITY": F.col("quantity").isNotNull() & parse_int("quantity").isNull(),
        "BAD_PRICE": F.col("unit_price").isNotNull()
        & parse_decimal_comma("unit_price").isNull(),
        "BAD_TOTAL": F.col("total_item").isNotNull()
        & parse_decimal("total_item").isNull(),
    }
    joined = attach_lookup(
        items.withColumn("order_key", order_key), header_keys, "order_key"
    )
    validated = project(
        joined, *items.columns, reasons=empty_to_null(all_issues(checks))
    )
    accepted_table = warehouse.refined.table("order_items_accepted")
    staged, invalid_items = accepted_table.stage_screened(
        validated, "reasons", evolve_schema=True
    )
    quarantined = warehouse.refined.write_table(
        invalid_items, "order_items_quarantine", evolve_schema=True
    )
    accepted_table.publish(staged)
    return project(
        quarantined,
        *FEED_SCHEMAS["erp_order_items"].names,
        source_file=SOURCE_FILE,
        reasons="reasons"
    )


def dq_delivery_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """List delivery records with missing or out-of-order dates, which distort lead times."""
    model = open_model(spark, source)
    dispatch_date = F.to_date("dispatched_at")
    delivery_date = F.to_date("delivered_at")
    checks = {
        "NO_DISPATCH_TIME": dispatch_date.isNull(),
        "NO_DELIVERY_TIME": (F.col("delivery_status") == model.rules.delivered_status)
        & delivery_date.isNull(),
        "DELIVERED_BEFORE_DISPATCH": delivery_date < dispatch_date,
        "DISPATCHED_BEFORE_ORDER": dispatch_date < F.col("order_date"),
    }
    deliveries = attach_lookup(model.refined_fact_logistics, model.headers, "order_id")
    columns = ("delivery_id", "order_id", "order_date", "dispatched_at", "delivered_at")
    return project(deliveries, *columns, issue=first_issue(checks)).dropna(
        subset="issue"
    )


def sales_amount_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Recover prices and totals that fail to parse due to a decimal comma, thousands separator or 'R$'.

    Only items with a recovered amount are returned.
    """
    items = project(
        open_model(spark, source).raw("erp_order_items"),
        order_id=normalize_text("order_id"),
        product_id=normalize_text("product_code"),
        raw_unit_price="unit_price",
        raw_total_item="total_item",
        price=parse_decimal_comma("unit_price"),
        total=parse_decimal("total_item"),
    )
    is_price_null = F.col("price").isNull()
    is_total_null = F.col("total").isNull()
    price = F.coalesce("price", parse_formatted_amount("raw_unit_price"))
    total = F.coalesce("total", parse_formatted_amount("raw_total_item"))
    repaired = project(
        items,
        "order_id",
        "product_id",
        "raw_unit_price",
        "raw_total_item",
        unit_price=price,
        total_item_value=total,
        price_recovered=is_price_null & price.isNotNull(),
        total_recovered=is_total_null & total.isNotNull(),
    )
    return repaired.filter(F.col("price_recovered") | F.col("total_recovered"))


def ticket_customer_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill missing ticket customer IDs from the order, and flag tickets whose ID conflicts with the order's."""
    model = open_model(spark, source)
    order_customers = project(
        model.headers, "order_id", buyer=empty_to_null("customer_id")
    )
    ticket_customer = empty_to_null("customer_id")
    order_customer = F.col("buyer")
    return project(
        attach_lookup(model.refined_fact_occurrences, order_customers, "order_id"),
        "ticket_id",
        "order_id",
        customer_id=F.coalesce(ticket_customer, order_customer),
        customer_source=F.when(ticket_customer.isNotNull(), "ticket")
        .when(order_customer.isNotNull(), "order")
        .otherwise("none"),
        is_conflict=F.coalesce(ticket_customer != order_customer, F.lit(False)),
    )
