"""Data quality reports on nulls silently introduced by parsing and lookups, and their impact on reporting."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.config import Rules
from bateia.functions.columns import sql_name
from bateia.functions.kpis import first_issue
from bateia.functions.numbers import (
    money_sum,
    parse_decimal,
    parse_decimal_comma,
    parse_int,
)
from bateia.functions.text import text_shape
from bateia.functions.times import (
    parse_date_multi,
    parse_iso_timestamp,
    parse_timestamp_multi,
)
from bateia.layers.model import Source, open_model
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import aggregate, project, union_all


def get_column_parsers(rules: Rules) -> dict[str, dict[str, Callable[[str], Column]]]:
    """Return the refined layer's numeric, date and timestamp parsers, keyed by raw table and column."""
    parse_date = partial(parse_date_multi, formats=rules.date_formats)
    parse_time = partial(parse_timestamp_multi, formats=rules.time_formats)
    return {
        "erp_order_items": {
            "quantity": parse_int,
            "unit_price": parse_decimal_comma,
            "total_item": parse_decimal,
        },
        "erp_order_headers": {"order_date": parse_date},
        "deliveries": {
            "cost": parse_decimal,
            "timestamps.shipped_at": parse_time,
            "timestamps.delivered_at": parse_time,
        },
        "support_tickets": {"created_at": parse_time},
        "product_dump": {
            "pricing.list_price": parse_decimal,
            "updated_at": parse_iso_timestamp,
        },
        "sellers": {"hire_date": parse_date},
    }


def dq_unreadable_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count the numbers, dates and timestamps that the refined layer parses to null, by column and format.

    Values are grouped by format pattern (e.g. '9/9/9' for '3/1/2025'), with one example per pattern.
    A frequent pattern should be raised with the source system's owners or added to the parsing rules.
    """
    model = open_model(spark, source)

    def find_unparseable_values(
        table: str, parsers: Mapping[str, Callable[[str], Column]]
    ) -> DataFrame:
        failures = {
            name: F.when(parse(name).isNull(), F.col(name))
            for name, parse in parsers.items()
        }
        values = project(model.raw(table), **failures).unpivot(
            [], list(map(sql_name, failures)), "column_name", "value"
        )
        return values.withColumn("table_name", F.lit(table))

    values = union_all(
        find_unparseable_values(table, parsers)
        for table, parsers in get_column_parsers(model.rules).items()
    )
    return aggregate(
        values.dropna(subset="value"),
        ["table_name", "column_name", text_shape("value").alias("shape")],
        row_count=F.count("*"),
        example=F.min("value"),
    )


def dq_unattributed_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the items and revenue reported under a null year, channel, region or category by cause."""
    model = open_model(spark, source)
    orders = attach_lookup(
        model.order_totals,
        model.sellers.withColumn("is_listed", F.lit(True)),
        "seller_id",
    )
    seller_causes = {
        "NO_SELLER": F.isnull("seller_id"),
        "UNKNOWN_SELLER": F.isnull("is_listed"),
    }
    by_order = _aggregate_by_cause(
        orders,
        year=first_issue(
            {
                "NO_DATE": F.isnull("order_date"),
                "OUTSIDE_CALENDAR": ~model.in_calendar("order_date"),
            }
        ),
        channel_name=first_issue(
            {**seller_causes, "UNKNOWN_CHANNEL": F.isnull("channel_name")}
        ),
        region_name=first_issue(
            {**seller_causes, "NO_REGION": F.isnull("region_name")}
        ),
    )
    product_totals = aggregate(
        model.items,
        ["product_id"],
        item_count=F.count("*"),
        net_revenue=money_sum("net_revenue"),
    )
    by_product = _aggregate_by_cause(
        product_totals.join(model.products, "product_id", "left"),
        category=first_issue(
            {
                "NO_PRODUCT": F.isnull("product_id"),
                "UNKNOWN_PRODUCT": F.isnull("category"),
            }
        ),
    )
    return by_order.unionByName(by_product)


def _aggregate_by_cause(totals: DataFrame, **causes: Column) -> DataFrame:
    measures = ["item_count", "net_revenue"]
    unpivoted = project(totals, *measures, **causes).unpivot(
        measures, list(causes), "view_column", "cause"
    )
    return aggregate(
        unpivoted.dropna(subset="cause"),
        ["view_column", "cause"],
        item_count=F.sum("item_count"),
        net_revenue=money_sum("net_revenue"),
    )
