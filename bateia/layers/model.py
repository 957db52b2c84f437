"""Unified access to the sales model's tables, whether materialized or derived on demand.

Jobs take a `source`: a folder of raw extracts, a `Warehouse`, or a `SalesModel`. This lets the same
report run against a materialized star schema or as a single query plan over the raw data.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, partial
from os import PathLike, fspath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.config import DEFAULT_RULES, Rules
from bateia.layers import gold, refined, view
from bateia.operators.joins import attach_lookup
from bateia.sources.extracts import read_extract
from bateia.storage.warehouse import Layer, Warehouse


class LayerTable:
    """Descriptor that reads the materialized table of the same name, or derives it if there is none."""

    def __init__(self, derive: Callable[["SalesModel"], DataFrame]):
        self.derive = derive

    def __get__(
        self, model: "SalesModel | None", owner: type
    ) -> "DataFrame | LayerTable":
        if model is None:
            return self
        name = self.derive.__name__
        df = (
            model.stored[name].read_table(name)
            if name in model.stored
            else self.derive(model)
        )
        setattr(model, name, df)
        return df


class SalesModel:
    """Lazy DataFrames for the refined and gold tables and the intermediate datasets shared by reports.

    `raw` returns a raw table by name. `stored` maps each materialized table's name to its layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Callable[[str], DataFrame],
        rules: Rules = DEFAULT_RULES,
        stored: Mapping[str, Layer] | None = None,
    ):
        self.spark = spark
        self.raw = raw
        self.rules = rules
        self.stored = dict(stored or {})

    def table(self, name: str) -> DataFrame:
        """Return a refined, gold or raw table by name."""
        is_layer_table = isinstance(getattr(type(self), name, None), LayerTable)
        return getattr(self, name) if is_layer_table else self.raw(name)

    def derive(self, name: str) -> DataFrame:
        """Recompute a refined or gold table from its inputs, even if it is already materialized."""
        return getattr(type(self), name).derive(self)

    def reading(self, layer: Layer, names: Iterable[str]) -> "SalesModel":
        """Return a copy of the model that reads the named tables from `layer`."""
        return type(self)(
            self.spark,
            self.raw,
            self.rules,
            {**self.stored, **dict.fromkeys(names, layer)},
        )

    def in_calendar(self, date_column: str) -> Column:
        """Check whether the date is in the calendar dimension, using a range predicate to avoid a join."""
        return F.col(date_column).between(
            self.rules.calendar_start, self.rules.calendar_end
        )

    def is_purchase(self) -> Column:
        """Check whether an item or order is a purchase: not cancelled and dated within the calendar range."""
        return (F.col("is_cancelled") == 0) & self.in_calendar("order_date")

    @LayerTable
    def refined_dim_products(self) -> DataFrame:
        return refined.build_dim_products(self.raw("product_dump"))

    @LayerTable
    def refined_dim_clients(self) -> DataFrame:
        return refined.build_dim_clients(self.raw("crm_customers"), self.rules)

    @LayerTable
    def refined_dim_regions(self) -> DataFrame:
        return refined.build_dim_regions(self.raw("legacy_regions"), self.rules)

    @LayerTable
    def refined_dim_sellers(self) -> DataFrame:
        return refined.build_dim_sellers(
            self.raw("sellers"), self.raw("sales_channels"), self.rules
        )

    @LayerTable
    def refined_fact_sales(self) -> DataFrame:
        return refined.build_fact_sales(
            self.raw("erp_order_items"), self.raw("erp_order_headers"), self.rules
        )

    @LayerTable
    def refined_fact_logistics(self) -> DataFrame:
        return refined.build_fact_logistics(self.raw("deliveries"), self.rules)

    @LayerTable
    def refined_fact_occurrences(self) -> DataFrame:
        return refined.build_fact_occurrences(self.raw("support_tickets"), self.rules)

    @LayerTable
    def gold_dim_locations(self) -> DataFrame:
        return gold.build_dim_locations(
            self.refined_dim_sellers, self.refined_dim_regions, self.rules
        )

    @LayerTable
    def gold_dim_products(self) -> DataFrame:
        return gold.build_dim_products_gold(self.refined_dim_products, self.rules)

    @LayerTable
    def gold_dim_calendar(self) -> DataFrame:
        return gold.build_dim_calendar(self.spark, self.rules)

    @LayerTable
    def gold_dim_sellers(self) -> DataFrame:
        return self.refined_dim_sellers

    @LayerTable
    def gold_fct_sales_master(self) -> DataFrame:
        if "refined_fact_sales" in self.stored:
            return gold.build_fct_sales(
                self.refined_fact_sales, self.refined_fact_logistics, self.rules
            )
        return gold.to_sales_fact(
            attach_lookup(self.items, self.order_context, "order_id"), self.rules
        )

    @LayerTable
    def gold_fct_customer_experience(self) -> DataFrame:
        return gold.build_fct_customer_experience(
            self.refined_fact_occurrences, self.rules
        )

    @cached_property
    def master_view(self) -> DataFrame:
        """The denormalized reporting view."""
        return view.build_star_view(
            {name: self.table(name) for name in view.VIEW_TABLES}, self.rules
        )

    @cached_property
    def header_versions(self) -> DataFrame:
        """All order header versions with their load timestamps, including corrections."""
        return refined.clean_headers(self.raw("erp_order_headers"), self.rules)

    @cached_property
    def headers(self) -> DataFrame:
        """The latest header for each order, including orders without items."""
        return refined.get_latest_headers(self.header_versions)

    @cached_property
    def deliveries(self) -> DataFrame:
        """One deduplicated delivery record per order, including orders without items."""
        return gold.chosen_deliveries(self.refined_fact_logistics)

    @cached_property
    def order_context(self) -> DataFrame:
        """Headers pre-joined with deliveries, so items need only one shuffle to join both."""
        return self.headers.join(self.deliveries, "order_id", "full")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product, as used in the reporting view."""
        return view.current_products(self.gold_dim_products)

    @cached_property
    def sellers(self) -> DataFrame:
        """One row per seller, with the channel and region used in the reporting view."""
        return view.seller_profiles(self.gold_dim_sellers, self.gold_dim_locations)

    @cached_property
    def items(self) -> DataFrame:
        """Order items with revenue, without header or delivery columns."""
        if "refined_fact_sales" in self.stored:
            return self.sales.drop(*refined.HEADER_COLUMNS)
        return gold.with_revenue(
            refined.clean_items(self.raw("erp_order_items"), self.rules), self.rules
        )

    @cached_property
    def sales(self) -> DataFrame:
        """Order items with revenue and header columns, without delivery columns."""
        return gold.with_revenue(self.refined_fact_sales, self.rules)

    @cached_property
    def order_totals(self) -> DataFrame:
        """Item totals and header columns per order, plus one row for items with a null order ID."""
        if "refined_fact_sales" in self.stored:
            return gold.aggregate_by_order(self.sales, refined.HEADER_COLUMNS)
        # Both sides are co-partitioned with one row per order, so the join has no skew or extra shuffle.
        return gold.aggregate_by_order(self.items).join(
            self.headers, "order_id", "left"
        )

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order that has items, with its header, delivery, totals and flags."""
        if "gold_fct_sales_master" in self.stored:
            totals = gold.aggregate_by_order(
                self.gold_fct_sales_master, gold.ORDER_ATTRIBUTES
            )
        else:
            totals = gold.with_shipping(
                self.order_totals.join(self.deliveries, "order_id", "left"), self.rules
            )
        return gold.to_orders_fact(totals, self.rules)


Source = str | PathLike | Warehouse | SalesModel


def open_model(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> SalesModel:
    """Return a sales model backed by a folder of raw extracts or a warehouse's materialized tables."""
    if isinstance(source, SalesModel):
        return source
    if isinstance(source, Warehouse):
        stored = {
            name: layer
            for layer in (source.refined, source.gold)
            for name in layer.table_names()
        }
        return SalesModel(spark, source.raw.read_table, rules, stored)
    return SalesModel(spark, partial(read_extract, spark, fspath(source)), rules)


def resolve_job_io(
    spark: SparkSession, source: Source, warehouse: Warehouse | None
) -> tuple[SalesModel, Warehouse]:
    """Return a job's input model and write target: `warehouse`, else the source warehouse, else a temporary one."""
    if warehouse is None:
        warehouse = (
            source if isinstance(source, Warehouse) else Warehouse.temporary(spark)
        )
    return open_model(spark, source), warehouse
