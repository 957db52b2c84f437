"""The denormalized reporting view over the star schema.

The dimensions have multiple rows per join key: product versions, seller changes, and every state of a
region for each of its sellers. Joining them directly fans each sale out to thousands of rows, so the
view first reduces each dimension to one row per key.

A catalog view must be defined in SQL, so the SQL is the single source of truth and the DataFrame
functions execute it. Names in braces are placeholders for the gold tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from bateia.config import DEFAULT_RULES, Rules
from bateia.functions.numbers import AMOUNT_TYPE
from bateia.operators.joins import build_join_condition

VIEW_NAME = "analytics_master_view"
VIEW_TABLES = (
    "gold_fct_sales_master",
    "gold_dim_calendar",
    "gold_dim_products",
    "gold_dim_sellers",
    "gold_dim_locations",
)

_CURRENT_PRODUCTS = """(
    SELECT product_id, latest.product_name, latest.category, latest.subcategory
    FROM (
        SELECT upper(product_id) AS product_id,
               max(struct(_updated_at, product_name, category, subcategory)) AS latest
        FROM {gold_dim_products}
        WHERE product_id IS NOT NULL
        GROUP BY upper(product_id)
    )
)"""

_SELLER_PROFILES = f"""(
    SELECT current_seller.seller_id, current_seller.channel_name, region.region_name, region.state
    FROM (
        SELECT seller_id, latest.regional_code, latest.canal_name AS channel_name
        FROM (
            SELECT seller_id, max(struct(_ingestion_timestamp, regional_code, canal_name)) AS latest
            FROM {{gold_dim_sellers}}
            WHERE seller_id IS NOT NULL
            GROUP BY seller_id
        )
    ) AS current_seller
    LEFT JOIN (
        SELECT regional_code,
               min(regional_name) AS region_name,
               array_join(sort_array(collect_set(uf)), ',') AS state
        FROM {{gold_dim_locations}}
        GROUP BY regional_code
    ) AS region ON {build_join_condition("current_seller", "region", ["regional_code"])}
)"""

_ALL_SELLER_LOCATIONS = f"""(
    SELECT any_seller.seller_id, canal_name AS channel_name, regional_name AS region_name, uf AS state
    FROM {{gold_dim_sellers}} AS any_seller
    LEFT JOIN {{gold_dim_locations}} AS place ON {build_join_condition("any_seller", "place", ["regional_code"])}
)"""


def build_view_query(rules: Rules = DEFAULT_RULES, grain: str = "safe") -> str:
    """Build the view's SQL. Grain 'safe' returns one row per item; 'literal' skips dimension deduplication."""
    if grain not in ("safe", "literal"):
        raise ValueError("grain must be 'safe' or 'literal'")
    products_sql = _CURRENT_PRODUCTS if grain == "safe" else "{gold_dim_products}"
    sellers_sql = _SELLER_PROFILES if grain == "safe" else _ALL_SELLER_LOCATIONS
    return f"""
        SELECT year, month, month_name, quarter,
               product_name, category, subcategory,
               channel_name, region_name, state,
               order_id, order_date, net_revenue, quantity, total_item_value, shipping_cost,
               is_cancelled, lead_time_days,
               if(lead_time_days > {rules.sla_days:d}, 1, 0) AS is_delayed,
               if(nvl(quantity, 0) = 0, 0, try_divide(total_item_value, quantity))::{AMOUNT_TYPE} AS ticket_avg_item
        FROM {{gold_fct_sales_master}} AS sale
        LEFT JOIN {sellers_sql} AS seller ON {build_join_condition("sale", "seller", ["seller_id"])}
        LEFT JOIN {products_sql} AS product ON {build_join_condition("sale", "product", ["product_id"])}
        LEFT JOIN {{gold_dim_calendar}} ON order_date = date_key"""


def build_star_view(
    tables: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES, grain: str = "safe"
) -> DataFrame:
    """Run the view query against `tables`, which maps each name in `VIEW_TABLES` to a DataFrame."""
    return tables[VIEW_TABLES[0]].sparkSession.sql(
        build_view_query(rules, grain), **tables
    )


def current_products(products: DataFrame) -> DataFrame:
    """Return the latest name, category and subcategory for each uppercased product id."""
    return products.sparkSession.sql(_CURRENT_PRODUCTS, gold_dim_products=products)


def seller_profiles(sellers: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each seller's latest channel and region, with the region's states as a comma-separated string."""
    return sellers.sparkSession.sql(
        _SELLER_PROFILES, gold_dim_sellers=sellers, gold_dim_locations=locations
    )
