"""Data dictionary for the gold layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.config import Rules
from bateia.layers.model import Source, resolve_job_io
from bateia.layers.view import VIEW_NAME
from bateia.operators.shape import alias_columns, union_all
from bateia.plans.build import GOLD_TABLES, ensure_tables_stored, tasks_sized_for
from bateia.plans.views import publish_master_view
from bateia.sources.audit import drop_audit_columns
from bateia.storage.warehouse import Warehouse

# A column name has the same meaning in every table.
COLUMN_DESCRIPTIONS = {
    "canal_id": "Code of the seller's sales channel, if the channel list has it.",
    "canal_name": "Name of the seller's sales channel.",
    "carrier_name": "Carrier of the order's latest delivery.",
    "category": "Top level of the product hierarchy.",
    "channel_name": "Sales channel of the order's seller, as last recorded.",
    "created_at": "Time at which the support ticket was opened.",
    "customer_id": "Code of the customer.",
    "date_key": "Calendar day, to be joined with an order date.",
    "delivered_at": "Time at which the order's latest delivery arrived.",
    "dispatched_at": "Time at which the order's latest delivery was sent.",
    "hire_date": "Day on which the seller was hired.",
    "is_cancelled": "1 if the item was cancelled, else 0.",
    "is_critical": "1 if the ticket has the critical severity, else 0.",
    "is_delayed": "1 if the lead time exceeds the agreed days, else 0, also while it is unknown.",
    "lead_time_days": "Calendar days from dispatch to delivery.",
    "month": "Number of the month, from 1 to 12.",
    "month_name": "English name of the month.",
    "net_revenue": "Value of the item, or 0 if it was cancelled.",
    "occurrence_type": "Reason for the support ticket.",
    "order_date": "Day of the order, from its latest header.",
    "order_id": "Code of the order.",
    "product_id": "Code of the product; compare it in upper case.",
    "product_name": "Name of the product.",
    "product_status": "Whether the product is active, inactive or discontinued.",
    "quantity": "Units sold; negative for a return.",
    "quarter": "Quarter of the year, from 1 to 4.",
    "region_name": "Sales region of the order's seller, as last recorded.",
    "regional_code": "Code of the seller's sales region.",
    "regional_manager": "Manager of the sales region in that state.",
    "regional_name": "Name of the sales region.",
    "seller_id": "Code of the seller.",
    "seller_name": "Name of the seller.",
    "seller_status": "Whether the seller is active, inactive or on leave.",
    "severity": "Severity that support gave the ticket.",
    "shipping_cost": "Freight of the whole order, repeated on each item; do not sum it over items.",
    "shipping_mode": "Means of transport of the order's latest delivery.",
    "state": "All states of the seller's region, separated by commas.",
    "status_item": "Billing status of the item.",
    "subcategory": "Second level of the product hierarchy.",
    "ticket_avg_item": "Value of the item per unit, or 0 without a quantity.",
    "ticket_id": "Code of the support ticket; it repeats when the ticket changes.",
    "ticket_status": "Processing state of the support ticket.",
    "total_item_value": "Value of the order line, whether or not it was cancelled.",
    "uf": "One state of the seller's region.",
    "year": "Calendar year.",
}
DEFAULT_DESCRIPTION = "This column has not been described yet."


def describe_table(name: str, df: DataFrame, rules: Rules) -> DataFrame:
    """Profile a table in one pass, one row per business column. Missing-value placeholders do not count as filled."""
    column_profiles = []
    for column, data_type in drop_audit_columns(df).dtypes:
        is_filled = F.col(column).isNotNull()
        if data_type == "string":
            is_filled &= ~F.col(column).isin(
                "", rules.missing_label, rules.unnamed_carrier
            )
        profile = alias_columns(
            table_name=F.lit(name),
            column_name=F.lit(column),
            data_type=F.lit(data_type),
            row_count=F.count("*"),
            filled_rows=F.count_if(is_filled),
            description=F.lit(COLUMN_DESCRIPTIONS.get(column, DEFAULT_DESCRIPTION)),
        )
        column_profiles.append(F.struct(*profile))
    return df.agg(F.array(*column_profiles).alias("entries")).select(
        F.inline("entries")
    )


def gold_data_dictionary(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the type, description and completeness of every column in the gold tables and the reporting view."""
    model, warehouse = resolve_job_io(spark, source, warehouse)
    model = ensure_tables_stored(model, warehouse, GOLD_TABLES)
    published_dfs = {name: model.table(name) for name in GOLD_TABLES}
    published_dfs[VIEW_NAME] = publish_master_view(model, warehouse)
    dictionary_df = union_all(
        describe_table(name, df, model.rules) for name, df in published_dfs.items()
    )
    # Reading the view sorts the whole sales fact for each dimension that is too large to broadcast.
    with tasks_sized_for(spark, model.gold_fct_sales_master.count()):
        return warehouse.gold.write_table(dictionary_df, "gold_data_dictionary")
