"""Product reports: best sellers, ABC classification, discounts, attributes and bundles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bateia.functions.json_text import (
    enclosed_json,
    json_object,
    mark_numbers,
    unmarked_text,
)
from bateia.functions.numbers import WIDE_TOTAL_TYPE, money_sum, share, zero_if_null
from bateia.functions.text import trim_only
from bateia.functions.times import parse_iso_timestamp
from bateia.layers.model import Source, open_model
from bateia.operators.asof import join_as_of
from bateia.operators.dedupe import dedupe
from bateia.operators.itemsets import frequent_itemsets
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import aggregate, project
from bateia.operators.windows import SlicedWindows
from bateia.reports.revenue import order_period
from bateia.storage.scratch import materialize


def top_products_by_category(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the `top` products by net revenue per category and quarter, excluding cancelled items."""
    model = open_model(spark, source)
    totals = aggregate(
        model.sales.filter(model.is_purchase()).dropna(subset="product_id"),
        ["product_id", *order_period(model, "year", "quarter")],
        quantity=zero_if_null(F.sum("quantity")),
        net_revenue=money_sum("net_revenue"),
    )
    # Spark applies the rank filter in each task before the shuffle, so no task receives an entire category.
    rank_window = Window.partitionBy("year", "quarter", "category").orderBy(
        F.desc("net_revenue"), "product_id"
    )
    return (
        attach_lookup(totals, model.products, "product_id")
        .withColumn("revenue_rank", F.row_number().over(rank_window))
        .filter(F.col("revenue_rank") <= top)
        .select(
            "year",
            "quarter",
            "category",
            "revenue_rank",
            "product_id",
            "product_name",
            "quantity",
            "net_revenue",
        )
    )


def product_abc_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    items = open_model(spark, source).items.filter(F.col("product_id").isNotNull())
    revenue = F.col("net_revenue")
    totals = materialize(
        aggregate(items, ["product_id"], net_revenue=money_sum(revenue)).filter(
            revenue > 0
        )
    )
    grand_total = totals.agg(F.sum(revenue)).scalar()
    ranked = SlicedWindows(["assortment"]).running(
        totals.withColumn("assortment", F.lit(0)),
        [-revenue, "product_id"],
        revenue_rank=F.lit(1),
        through=revenue,
    )
    scaled_preceding_revenue = (F.col("through") - revenue) * 100
    return project(
        ranked.withColumn("total", grand_total),
        "product_id",
        "net_revenue",
        "revenue_rank",
        cumulative_share=share("through", "total"),
        abc_class=F.when(scaled_preceding_revenue < F.col("total") * a_percent, "A")
        .when(scaled_preceding_revenue < F.col("total") * b_percent, "B")
        .otherwise("C"),
    )


def list_price_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sold item to the home-currency list price as of its order date and compute the discount."""
    model = open_model(spark, source)
    list_prices = project(
        model.refined_dim_products.filter(
            F.col("currency") == model.rules.home_currency
        ),
        "last_api_update",
        product_id=F.upper("product_code"),
        order_date=F.to_date("last_api_update"),
        list_price="price_reference",
    )
    daily_prices = dedupe(
        list_prices.dropna(),
        ["product_id", "order_date"],
        ["last_api_update", "list_price"],
    )
    columns = ("order_id", "order_date", "product_id", "quantity", "unit_price")
    sales = materialize(model.refined_fact_sales.select(*columns))
    priced_sales = join_as_of(
        sales, daily_prices, "product_id", "order_date", "list_price"
    )
    discount = (F.col("list_price") - F.col("unit_price")) * F.col("quantity")
    return priced_sales.withColumn("discount_value", discount.cast(WIDE_TOTAL_TYPE))


def product_attributes_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each product version's free-form JSON attributes into one row per key or array element."""
    versions = project(
        open_model(spark, source).raw("product_dump"),
        product_code=trim_only("product.product_id"),
        last_api_update=parse_iso_timestamp("updated_at"),
        enclosed=enclosed_json(mark_numbers("attributes")),
    )
    members = json_object("enclosed").cast("map<string,variant>")
    exploded = versions.select(
        "product_code",
        "last_api_update",
        F.explode(members).alias("attribute_name", "member"),
    )
    attributes = exploded.withColumn(
        "elements", F.try_variant_get("member", "$", "array<variant>")
    )
    return project(
        attributes.select(
            "*",
            F.posexplode(F.coalesce("elements", F.array("member"))).alias(
                "index", "element"
            ),
        ),
        "product_code",
        "last_api_update",
        "attribute_name",
        element_position=F.when(F.col("elements").isNotNull(), F.col("index") + 1),
        attribute_value=unmarked_text("element"),
    )


def frequent_product_bundles(
    spark: SparkSession, source: Source, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Find itemsets of up to `max_size` products in at least `min_orders` orders, excluding cancelled items."""
    order_items = open_model(spark, source).items.filter(F.col("is_cancelled") == 0)
    bundles = frequent_itemsets(
        order_items, "order_id", "product_id", min_orders, max_size
    )
    return project(
        bundles,
        products=F.array_join("items", ","),
        bundle_size=F.size("items"),
        order_count="support",
        lift="lift",
    )
