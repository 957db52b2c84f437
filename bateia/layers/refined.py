"""The refined layer: clean and cast raw string columns, and rename them to English.

Keys are normalized before deduplication and joins, and unparseable values become null.
Every table keeps the load timestamp. The sales fact's inputs can also keep other `audit` columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.config import DEFAULT_RULES, Rules
from bateia.functions.numbers import parse_decimal, parse_decimal_comma, parse_int
from bateia.functions.text import (
    canonicalize,
    default_if_null,
    normalize_text,
    rewrite_if_contains,
    trim_only,
)
from bateia.functions.times import (
    parse_date_multi,
    parse_iso_timestamp,
    parse_timestamp_multi,
)
from bateia.operators.dedupe import dedupe
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import alias_columns, project
from bateia.sources.schemas import LOADED_AT

CLIENT_ATTRIBUTES = ("customer_name", "segment", "company_size", "city", "state")
HEADER_COLUMNS = ("order_date", "customer_id", "seller_id")
ITEM_COLUMNS = (
    "product_id",
    "quantity",
    "unit_price",
    "total_item_value",
    "status_item",
)
SALES_COLUMNS = ("order_id", *HEADER_COLUMNS, *ITEM_COLUMNS)

# Sort columns for deduplicating an order's headers; the row with the highest values is kept.
HEADER_PRECEDENCE = (LOADED_AT, *HEADER_COLUMNS)


def build_dim_products(products: DataFrame) -> DataFrame:
    """Flatten the product dump to one row per product version, preserving the case of product codes."""
    columns = alias_columns(
        product_code=trim_only("product.product_id"),
        product_name=normalize_text("product.name"),
        category=normalize_text("product.category"),
        subcategory=normalize_text("product.subcategory"),
        product_status=normalize_text("product.status"),
        price_reference=parse_decimal("pricing.list_price"),
        currency=normalize_text("pricing.currency"),
        last_api_update=parse_iso_timestamp("updated_at"),
    )
    return products.select(*columns, LOADED_AT)


def clean_clients(
    customers: DataFrame, rules: Rules = DEFAULT_RULES, sequence: str = LOADED_AT
) -> DataFrame:
    """Clean all CRM rows, mapping states to their full names and keeping the `sequence` ordering column."""
    columns = alias_columns(
        customer_id=normalize_text("customer_id"),
        customer_name=normalize_text("nome_cliente"),
        segment=normalize_text("segmento"),
        company_size=normalize_text("porte"),
        city=normalize_text("cidade"),
        state=canonicalize("estado", rules.state_names),
    )
    return customers.select(*columns, sequence)


def build_dim_clients(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest CRM record for each customer."""
    return dedupe(
        clean_clients(customers, rules),
        ["customer_id"],
        [LOADED_AT, *CLIENT_ATTRIBUTES],
    )


def build_dim_regions(regions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest row per region and state, dropping rows with an invalid or null region code."""
    columns = alias_columns(
        regional_code=canonicalize("regional_code", rules.region_codes),
        active_flag=normalize_text("active_flag"),
        regional_name=rewrite_if_contains(
            "regional_name", rules.southern_region, rules.southern_region
        ),
        regional_manager=normalize_text("manager_name"),
        state=canonicalize("state", rules.state_codes),
    )
    valid_regions = regions.select(*columns, LOADED_AT).filter(
        F.col("regional_code") != rules.invalid_region_code
    )
    return dedupe(valid_regions, ["regional_code", "state"], [LOADED_AT])


def build_dim_sellers(
    sellers: DataFrame,
    channels: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keep_unknown_channel: bool = False,
) -> DataFrame:
    """Join sellers to channels on channel id, without deduplicating either side.

    Channel ids missing from the lookup become null, unless `keep_unknown_channel` is set.
    """
    channel_id = normalize_text("id_canal")
    lookup = project(
        channels,
        canal_id=channel_id,
        listed_id=channel_id,
        canal_name=normalize_text("nome_canal"),
    )
    joined = attach_lookup(
        sellers.withColumn("canal_id", normalize_text("canal_id")), lookup, "canal_id"
    )
    columns = alias_columns(
        seller_id=normalize_text("seller_id"),
        seller_name=normalize_text("seller_name"),
        canal_id="canal_id" if keep_unknown_channel else "listed_id",
        canal_name="canal_name",
        seller_status=normalize_text("status"),
        regional_code=canonicalize("regional_code", rules.region_codes),
        hire_date=parse_date_multi("hire_date", rules.date_formats),
    )
    return joined.select(*columns, LOADED_AT)


def clean_items(
    items: DataFrame, rules: Rules = DEFAULT_RULES, audit: Sequence[str] = (LOADED_AT,)
) -> DataFrame:
    """Clean and cast order items. ERP prices use a decimal comma or point, but totals always use a point."""
    columns = alias_columns(
        order_id=normalize_text("order_id"),
        product_id=normalize_text("product_code"),
        quantity=parse_int("quantity"),
        unit_price=parse_decimal_comma("unit_price"),
        total_item_value=parse_decimal("total_item"),
        status_item=default_if_null(normalize_text("item_status"), rules.missing_label),
    )
    return items.select(*columns, *audit)


def clean_headers(
    headers: DataFrame,
    rules: Rules = DEFAULT_RULES,
    audit: Sequence[str] = (LOADED_AT,),
) -> DataFrame:
    """Clean and cast all order headers, including corrections."""
    columns = alias_columns(
        order_id=normalize_text("order_id"),
        order_date=parse_date_multi("order_date", rules.date_formats),
        customer_id=normalize_text("customer_code"),
        seller_id=normalize_text("seller_id"),
    )
    return headers.select(*columns, *audit)


def get_latest_headers(cleaned_headers: DataFrame) -> DataFrame:
    """Return the latest header for each non-null order id."""
    valid_headers = cleaned_headers.filter(F.col("order_id").isNotNull())
    return dedupe(valid_headers, ["order_id"], HEADER_PRECEDENCE).drop(LOADED_AT)


def attach_header(df: DataFrame, cleaned_headers: DataFrame) -> DataFrame:
    """Add the order date, customer and seller from each order's latest header, without join fan-out."""
    return attach_lookup(df, get_latest_headers(cleaned_headers), "order_id")


def build_fact_sales(
    items: DataFrame, headers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the sales fact with exactly one row per raw order item, joined to its latest order header."""
    sales = attach_header(clean_items(items, rules), clean_headers(headers, rules))
    return sales.select(*SALES_COLUMNS, LOADED_AT)


def build_fact_logistics(
    deliveries: DataFrame,
    rules: Rules = DEFAULT_RULES,
    audit: Sequence[str] = (LOADED_AT,),
) -> DataFrame:
    """Flatten deliveries to one row per carrier notification."""
    columns = alias_columns(
        delivery_id=normalize_text("delivery_id"),
        order_id=normalize_text("order_ref"),
        shipping_mode=normalize_text("carrier.mode"),
        carrier_name=default_if_null(
            normalize_text("carrier.name"), rules.unnamed_carrier
        ),
        shipping_cost=parse_decimal("cost"),
        delivery_status=normalize_text("delivery_status"),
        dispatched_at=parse_timestamp_multi(
            "timestamps.shipped_at", rules.time_formats
        ),
        delivered_at=parse_timestamp_multi(
            "timestamps.delivered_at", rules.time_formats
        ),
    )
    return deliveries.select(*columns, *audit)


def build_fact_occurrences(
    tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per support ticket state, with normalized order and customer join keys."""
    columns = alias_columns(
        ticket_id=normalize_text("ticket_id"),
        order_id=normalize_text("order_id"),
        customer_id=normalize_text("customer_code"),
        occurrence_type=normalize_text("event_type"),
        severity=normalize_text("severity"),
        ticket_status=normalize_text("status"),
        created_at=parse_timestamp_multi("created_at", rules.time_formats),
    )
    return tickets.select(*columns, LOADED_AT)
