"""Source feed schemas. Raw values are strings and are cast to their types in the refined layer."""

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

LOADED_AT = "_ingestion_timestamp"
SOURCE_FILE = "_source_file"
AUDIT_COLUMNS = (LOADED_AT, SOURCE_FILE)

# Readers that can reject a line store its text in this column, which is null for valid records.
REJECTED_LINE = "_rejected_line"

# This audit column holds any fields of a record that are not declared in the feed schema.
UNDECLARED = "_undeclared"
UNDECLARED_TYPE = "array<struct<name: string, value: string>>"


def _build_struct_type(*fields: str | tuple[str, StructType]) -> StructType:
    """Build a schema of string fields and nested structs."""
    return StructType(
        [
            (
                StructField(field, StringType())
                if isinstance(field, str)
                else StructField(*field)
            )
            for field in fields
        ]
    )


FEED_SCHEMAS = {
    "erp_order_items": _build_struct_type(
        "order_id",
        "product_code",
        "quantity",
        "unit_price",
        "total_item",
        "item_status",
    ),
    "erp_order_headers": _build_struct_type(
        "order_id", "order_date", "customer_code", "seller_id"
    ),
    "deliveries": _build_struct_type(
        "delivery_id",
        "order_ref",
        ("carrier", _build_struct_type("mode", "name")),
        "cost",
        "delivery_status",
        ("timestamps", _build_struct_type("shipped_at", "delivered_at")),
    ),
    "support_tickets": _build_struct_type(
        "ticket_id",
        "order_id",
        "customer_code",
        "event_type",
        "severity",
        "status",
        "created_at",
    ),
    "product_dump": _build_struct_type(
        (
            "product",
            _build_struct_type(
                "product_id", "name", "category", "subcategory", "status"
            ),
        ),
        ("pricing", _build_struct_type("list_price", "currency")),
        "attributes",
        "updated_at",
    ),
    "sellers": _build_struct_type(
        "seller_id", "seller_name", "canal_id", "status", "regional_code", "hire_date"
    ),
    "sales_channels": _build_struct_type("id_canal", "nome_canal"),
    "legacy_regions": _build_struct_type(
        "regional_code", "active_flag", "regional_name", "manager_name", "state"
    ),
    "crm_customers": _build_struct_type(
        "customer_id", "nome_cliente", "segmento", "porte", "cidade", "estado"
    ),
}


def raw_schema(feed: str) -> StructType:
    """Return a raw table's schema: the feed columns followed by the two audit columns."""
    audit_fields = [
        StructField(LOADED_AT, TimestampNTZType()),
        StructField(SOURCE_FILE, StringType()),
    ]
    return StructType([*FEED_SCHEMAS[feed], *audit_fields])
