"""Data quality checks on join keys: referential integrity, duplicate keys and join fan-out."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.numbers import WIDE_TOTAL_TYPE, money_sum, zero_if_null
from bateia.functions.text import empty_to_null, normalize_text
from bateia.layers.model import SalesModel, Source, resolve_job_io, open_model
from bateia.operators.joins import attach_lookup, drop_orphans, splittable_join
from bateia.operators.shape import (
    aggregate,
    create_local_df,
    alias_columns,
    project,
    union_all,
)
from bateia.session import run_concurrently
from bateia.sources.audit import business_fields, drop_audit_columns
from bateia.sources.schemas import LOADED_AT
from bateia.storage.scratch import materialize
from bateia.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The join key of each raw table.
JOIN_KEYS = {
    "erp_order_headers": "order_id",
    "deliveries": "order_ref",
    "support_tickets": "ticket_id",
    "product_dump": "product.product_id",
    "sellers": "seller_id",
    "sales_channels": "id_canal",
    "crm_customers": "customer_id",
}

# The parent table and column referenced by each foreign key.
PARENT_KEYS = {
    "seller_id": ("refined_dim_sellers", "seller_id"),
    "customer_id": ("refined_dim_clients", "customer_id"),
    "product_id": ("refined_dim_products", "product_code"),
    "order_id": ("refined_fact_sales", "order_id"),
    "regional_code": ("refined_dim_regions", "regional_code"),
}

# The foreign key columns of each child table, by relationship name.
FOREIGN_KEYS = {
    "refined_fact_sales": {
        "sales_seller": "seller_id",
        "sales_customer": "customer_id",
        "sales_product": "product_id",
    },
    "refined_fact_logistics": {"delivery_order": "order_id"},
    "refined_fact_occurrences": {
        "ticket_order": "order_id",
        "ticket_customer": "customer_id",
    },
    "refined_dim_sellers": {"seller_region": "regional_code"},
}


def get_parent_keys(model: SalesModel, key: str) -> DataFrame:
    """Return a key's non-empty values from its parent table, uppercased to match the fact tables."""
    table, column = PARENT_KEYS[key]
    return (
        model.table(table)
        .filter(F.col(column) != "")
        .select(F.upper(column).alias(key))
    )


def dq_referential_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing and orphaned foreign keys for every relationship between the refined tables.

    Child and parent keys are unioned and aggregated by relationship and key, so hot keys are partially
    aggregated before the shuffle and each child table is scanned once for all its relationships.
    """
    model = open_model(spark, source)
    key_dfs, relations = [], []
    for table, keys in FOREIGN_KEYS.items():
        child_keys = project(model.table(table), **keys).unpivot(
            [], list(keys), "relation", "key"
        )
        key_dfs.append(
            project(child_keys, "relation", key=empty_to_null("key"), child=F.lit(1))
        )
        for relation, key in keys.items():
            key_dfs.append(
                project(
                    get_parent_keys(model, key),
                    relation=F.lit(relation),
                    key=key,
                    parent=F.lit(1),
                )
            )
            relations.append((relation,))
    key_dfs.append(create_local_df(spark, relations, "relation string"))
    key_counts = aggregate(
        union_all(key_dfs, fill_missing=True),
        ["relation", "key"],
        children=F.count("child"),
        parents=F.count("parent"),
    )
    child_count = F.col("children")
    is_missing = F.col("key").isNull()
    is_orphan = ~is_missing & (F.col("parents") == 0)
    return aggregate(
        key_counts,
        ["relation"],
        child_rows=F.sum(child_count),
        missing_key_rows=zero_if_null(F.sum(F.when(is_missing, child_count))),
        orphan_rows=zero_if_null(F.sum(F.when(is_orphan, child_count))),
        orphan_keys=F.count_if(is_orphan),
    )


def dq_near_miss_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List orphaned seller, customer and product IDs in sales that match a parent key on alphanumerics alone.

    Invisible characters such as tabs or non-breaking spaces break the join. These IDs can
    be corrected at the source without further investigation.
    """
    model = open_model(spark, source)
    columns = list(FOREIGN_KEYS["refined_fact_sales"].values())
    join_keys = ["key_column", "key_value"]
    sales_by_key = aggregate(
        model.sales.unpivot("net_revenue", columns, *join_keys),
        join_keys,
        item_rows=F.count("*"),
        net_revenue=money_sum("net_revenue"),
    )
    parent_keys = union_all(
        get_parent_keys(model, name).unpivot([], name, *join_keys) for name in columns
    ).distinct()
    normalized_key = empty_to_null(
        F.regexp_replace("key_value", r"[^\p{L}\p{N}]", "")
    ).alias("bare")
    # Materialize the totals, or Spark pushes the join and regex below the aggregate and runs them on every sales row.
    orphans = (
        materialize(sales_by_key)
        .join(parent_keys, join_keys, "left_anti")
        .select("*", normalized_key)
    )
    candidates = aggregate(
        parent_keys,
        ["key_column", normalized_key],
        suggested_key=F.min("key_value"),
        candidate_count=F.count("*"),
    )
    return splittable_join(orphans, candidates, ["key_column", "bare"], "inner").drop(
        "bare"
    )


def sales_drop_orphans(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the sales rows with valid seller, customer and product keys, and log how many rows were dropped."""
    model, warehouse = resolve_job_io(spark, source, warehouse)
    valid_df = drop_audit_columns(model.refined_fact_sales)
    for key in FOREIGN_KEYS["refined_fact_sales"].values():
        valid_df = drop_orphans(valid_df, get_parent_keys(model, key), key)
    stored_df = warehouse.refined.write_table(
        valid_df, "sales_without_orphans", evolve_schema=True
    )
    count_before, count_after = run_concurrently(
        spark, lambda df: df.count(), [model.refined_fact_sales, stored_df]
    )
    log.info(
        "sales_without_orphans: %d of %d rows removed",
        count_before - count_after,
        count_before,
    )
    return stored_df


def dq_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate join keys in the raw tables. A `variant_count` of 1 indicates resends; higher means conflicts."""
    model = open_model(spark, source)

    def get_key_variants(table: str, key: str) -> DataFrame:
        df = model.raw(table).filter(F.col(key).isNotNull())
        content = F.array(*business_fields(df))
        return project(
            df,
            LOADED_AT,
            source_table=F.lit(table),
            key_value=normalize_text(key),
            variant=content,
        )

    key_stats = aggregate(
        union_all(get_key_variants(table, key) for table, key in JOIN_KEYS.items()),
        ["source_table", "key_value"],
        row_count=F.count("*"),
        variant_count=F.count_distinct("variant"),
        first_loaded_at=F.min(LOADED_AT),
        last_loaded_at=F.max(LOADED_AT),
    )
    return key_stats.filter(F.col("row_count") > 1)


def analytics_view_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the fanned-out totals of a naive star join with actual sales, by region and state.

    The joined rows are never produced: their count is the product of each join key's match count.
    """
    model = open_model(spark, source)

    def fanout_factor(count_column: str) -> Column:
        """Return the match count, defaulting to 1 because a left join keeps unmatched rows."""
        return F.coalesce(count_column, F.lit(1))

    version_counts = aggregate(
        model.gold_dim_products, ["product_id"], versions=F.count("*")
    )
    by_seller = aggregate(
        attach_lookup(model.sales, version_counts, "product_id"),
        ["seller_id"],
        items=F.count("*"),
        revenue=money_sum("net_revenue"),
        versioned_items=F.sum(fanout_factor("versions")),
        versioned_revenue=zero_if_null(
            F.sum(fanout_factor("versions") * F.col("net_revenue"))
        ),
    )
    seller_counts = aggregate(
        model.gold_dim_sellers, ["seller_id", "regional_code"], seller_rows=F.count("*")
    )
    location_counts = aggregate(
        model.gold_dim_locations,
        ["regional_code", *alias_columns(region_name="regional_name", state="uf")],
        place_rows=F.count("*"),
    )
    joined_df = attach_lookup(
        attach_lookup(by_seller, seller_counts, "seller_id"),
        location_counts,
        "regional_code",
    )
    # A seller can map to the same location through several regional codes, but its items must count only once there.
    by_location = aggregate(
        joined_df,
        ["region_name", "state", *by_seller.columns],
        factor=F.sum(fanout_factor("seller_rows") * fanout_factor("place_rows")),
    )
    return aggregate(
        by_location,
        ["region_name", "state"],
        joined_rows=F.sum(F.col("factor") * F.col("versioned_items")),
        joined_revenue=F.sum(F.col("factor") * F.col("versioned_revenue")).cast(
            WIDE_TOTAL_TYPE
        ),
        item_rows=F.sum("items"),
        item_revenue=money_sum("revenue"),
    )
