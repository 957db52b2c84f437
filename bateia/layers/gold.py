"""Gold layer: a star schema with row-level KPIs and placeholder labels for missing attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.config import DEFAULT_RULES, Rules
from bateia.functions.kpis import flag_above, flag_equals, lead_time_days, net_revenue
from bateia.functions.numbers import money_sum, zero_if_null
from bateia.functions.text import clean_str
from bateia.layers.refined import CLIENT_ATTRIBUTES, HEADER_COLUMNS
from bateia.operators.calendar import calendar_dim
from bateia.operators.dedupe import dedupe
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import aggregate, project

# Sort columns for deduplicating an order's delivery records; the highest-sorting record is kept.
# A completed delivery therefore takes precedence over a dispatch record, regardless of arrival order.
DELIVERY_PRECEDENCE = (
    "delivered_at",
    "dispatched_at",
    "delivery_id",
    "shipping_cost",
    "carrier_name",
    "shipping_mode",
    "delivery_status",
)
SHIPPING_COLUMNS = ("shipping_mode", "carrier_name", "shipping_cost")
TIMING_COLUMNS = ("dispatched_at", "delivered_at", "lead_time_days")
ORDER_ATTRIBUTES = (*HEADER_COLUMNS, *SHIPPING_COLUMNS, *TIMING_COLUMNS)
FACT_COLUMNS = (
    "order_id",
    *HEADER_COLUMNS,
    "product_id",
    "status_item",
    *SHIPPING_COLUMNS,
    "quantity",
    "total_item_value",
    *TIMING_COLUMNS,
    "is_cancelled",
    "net_revenue",
)


def _clean_labels(rows: DataFrame, names: Sequence[str], rules: Rules) -> DataFrame:
    return rows.withColumns(
        {name: clean_str(name, rules.missing_label) for name in names}
    )


def build_dim_locations(
    sellers: DataFrame, regions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the location dimension: one row per seller record and state in its region, or one if unmatched."""
    attributes = (
        "seller_name",
        "canal_id",
        "regional_name",
        "regional_manager",
        "uf",
        "regional_code",
    )
    states = project(
        regions, "regional_code", "regional_name", "regional_manager", uf="state"
    )
    seller_locations = attach_lookup(sellers, states, "regional_code").select(
        "seller_id", *attributes
    )
    return _clean_labels(seller_locations, attributes, rules)


def build_dim_products_gold(
    products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the product dimension: every version with its category hierarchy and an audit timestamp."""
    attributes = ("product_name", "category", "subcategory", "product_status")
    product_id = F.col("product_code").alias("product_id")
    return _clean_labels(
        project(products, product_id, *attributes, _updated_at="last_api_update"),
        attributes,
        rules,
    )


def build_dim_clients_gold(
    clients: DataFrame, references: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per customer, adding inferred members for IDs in `references` that are missing from the CRM."""
    crm_clients = project(
        clients, "customer_id", *CLIENT_ATTRIBUTES, is_inferred=F.lit(False)
    )
    all_clients = crm_clients.join(
        references.select("customer_id").dropna().distinct(), "customer_id", "full"
    )
    return _clean_labels(
        all_clients.fillna(True, "is_inferred"), CLIENT_ATTRIBUTES, rules
    )


def build_dim_calendar(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the calendar dimension for the reporting date range."""
    return calendar_dim(spark, rules.calendar_start, rules.calendar_end)


def chosen_deliveries(logistics: DataFrame) -> DataFrame:
    """Deduplicate delivery records to one per order using `DELIVERY_PRECEDENCE`."""
    deliveries = logistics.filter(F.col("order_id").isNotNull()).select(
        "order_id", *DELIVERY_PRECEDENCE
    )
    return dedupe(deliveries, ["order_id"], DELIVERY_PRECEDENCE)


def attach_delivery(rows: DataFrame, logistics: DataFrame) -> DataFrame:
    """Join each row to its order's delivery without fan-out."""
    return attach_lookup(rows, chosen_deliveries(logistics), "order_id")


def with_revenue(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each item's cancellation flag and net revenue."""
    return items.withColumns(
        {
            "is_cancelled": flag_equals("status_item", rules.cancelled_status),
            "net_revenue": net_revenue(
                "status_item", "total_item_value", rules.cancelled_status
            ),
        }
    )


def with_shipping(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean the joined shipping labels, default null shipping costs to zero and add the lead time."""
    return _clean_labels(rows, ("shipping_mode", "carrier_name"), rules).withColumns(
        {
            "shipping_cost": zero_if_null("shipping_cost"),
            "lead_time_days": lead_time_days("dispatched_at", "delivered_at"),
        }
    )


def to_sales_fact(
    rows: DataFrame, rules: Rules = DEFAULT_RULES, extra: Sequence[str] = ()
) -> DataFrame:
    """Derive the sales fact columns from items already joined to their header and delivery."""
    enriched = with_shipping(with_revenue(rows, rules), rules)
    return _clean_labels(enriched, ["status_item"], rules).select(*FACT_COLUMNS, *extra)


def build_fct_sales(
    sales: DataFrame, logistics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the item-grain sales fact with delivery data. The order's full shipping cost repeats on every item."""
    return to_sales_fact(attach_delivery(sales, logistics), rules)


def build_fct_customer_experience(
    occurrences: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the customer experience fact: one row per ticket state, with a critical severity flag."""
    attributes = ("occurrence_type", "severity", "ticket_status")
    is_critical = flag_equals("severity", rules.critical_severity)
    tickets = project(
        occurrences,
        "ticket_id",
        "order_id",
        "customer_id",
        "created_at",
        *attributes,
        is_critical=is_critical,
    )
    return _clean_labels(tickets, attributes, rules)


def aggregate_by_order(items: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Aggregate items by order, keeping `attributes` shared by all of an order's items.

    An order is cancelled if all its items are. Items with a null order ID are grouped into one row.
    """
    return aggregate(
        items,
        ["order_id", *attributes],
        item_count=F.count("*"),
        gross_value=money_sum("total_item_value"),
        net_revenue=money_sum("net_revenue"),
        is_cancelled=F.min("is_cancelled"),
    )


def to_orders_fact(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the order-grain fact from totals with header and shipping columns, excluding null order IDs."""
    return project(
        totals.filter(F.col("order_id").isNotNull()),
        "order_id",
        *ORDER_ATTRIBUTES,
        "item_count",
        "gross_value",
        "net_revenue",
        "is_cancelled",
        is_delayed=flag_above("lead_time_days", rules.sla_days),
    )
