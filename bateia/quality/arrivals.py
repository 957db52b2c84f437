"""Data quality checks for late-arriving records, resent records and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.numbers import WIDE_TOTAL_TYPE, share, zero_if_null
from bateia.functions.text import normalize_text
from bateia.layers.model import Source, open_model
from bateia.layers.refined import ITEM_COLUMNS, clean_items
from bateia.operators.joins import attach_lookup, splittable_join
from bateia.operators.shape import aggregate, alias_columns, project, union_all
from bateia.quality.profile import unpivot_columns
from bateia.sources.schemas import LOADED_AT
from bateia.storage.scratch import materialize

# Low-cardinality categorical columns, by raw table.
CODE_COLUMNS = {
    "erp_order_items": ("item_status",),
    "deliveries": ("carrier.mode", "carrier.name", "delivery_status"),
    "support_tickets": ("event_type", "severity", "status"),
}


def dq_late_arrivals(
    spark: SparkSession, source: Source, allowed_days: int = 7
) -> DataFrame:
    """Measure the lag in days between a record's event time and its first load, per source and load month.

    This shows how long a period should stay open and what lookback a backfill needs. A record is an order,
    a distinct order item, a delivery, a ticket or a product version; resends, corrections and closures
    are not counted again. Orders and items take their event date from the latest header. Percentiles exclude
    records whose event date is null or later than their load date.
    """
    model = open_model(spark, source)

    def get_first_arrivals(
        df: DataFrame, keys: Sequence[str], event_time: Column
    ) -> DataFrame:
        """Return each record's first arrival. Rows with a null ID can only be deduplicated within a load."""
        fallback_key = F.when(F.isnull(keys[0]), F.struct(LOADED_AT, event_time)).alias(
            "unnamed"
        )
        earliest = aggregate(
            df,
            [*keys, fallback_key],
            first=F.min(F.struct(LOADED_AT, event_time.alias("happened"))),
        )
        return earliest.select(keys[0], "first.*")

    def get_order_arrivals(df: DataFrame, *keys: str) -> DataFrame:
        arrivals = get_first_arrivals(df, ["order_id", *keys], F.lit(0)).drop(
            "happened"
        )
        return attach_lookup(
            arrivals,
            project(model.headers, "order_id", happened="order_date"),
            "order_id",
        )

    last_event_time = F.greatest("dispatched_at", "delivered_at")
    version_keys = ["product_code", "last_api_update"]
    arrivals_by_table = {
        "erp_order_items": get_order_arrivals(
            clean_items(model.raw("erp_order_items"), model.rules), *ITEM_COLUMNS
        ),
        "erp_order_headers": get_order_arrivals(model.header_versions),
        "deliveries": get_first_arrivals(
            model.refined_fact_logistics, ["delivery_id"], last_event_time
        ),
        "support_tickets": get_first_arrivals(
            model.refined_fact_occurrences, ["ticket_id"], F.col("created_at")
        ),
        "product_dump": get_first_arrivals(
            model.refined_dim_products, version_keys, F.col("last_api_update")
        ),
    }
    load_month = F.trunc(F.to_date(LOADED_AT), "month")
    lags = union_all(
        project(
            df,
            source_table=F.lit(name),
            load_month=load_month,
            days=F.datediff(LOADED_AT, "happened"),
        )
        for name, df in arrivals_by_table.items()
    )

    def percentile(fraction: float) -> Column:
        return F.expr(
            f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY if(days >= 0, days, NULL))"
        ).cast("int")

    lag_days = F.col("days")
    return aggregate(
        lags,
        ["source_table", "load_month"],
        record_count=F.count("*"),
        undated_records=F.count_if(lag_days.isNull()),
        future_records=F.count_if(lag_days < 0),
        late_records=F.count_if(lag_days > allowed_days),
        median_days=percentile(0.5),
        p95_days=percentile(0.95),
        p99_days=percentile(0.99),
    )


def dq_resent_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """List order items resent in a later load, with the revenue that the duplicates add to the fact.

    Items have no line number, so the fact keeps every row. Identical rows within an item's first load
    may be separate order lines and are not counted as duplicates.
    """
    item_keys = ["order_id", *ITEM_COLUMNS]
    items = open_model(spark, source).items.dropna(subset="order_id")
    counts_by_load = aggregate(
        items, [*item_keys, "net_revenue", LOADED_AT], rows=F.count("*")
    )
    history = aggregate(
        counts_by_load,
        [*item_keys, "net_revenue"],
        first_loaded_at=F.min(LOADED_AT),
        last_loaded_at=F.max(LOADED_AT),
        resent_rows=F.sum("rows") - F.min_by("rows", LOADED_AT),
    )
    overstated = (zero_if_null("net_revenue") * F.col("resent_rows")).cast(
        WIDE_TOTAL_TYPE
    )
    return (
        history.filter(F.col("resent_rows") > 0)
        .withColumn("overstated_revenue", overstated)
        .drop("net_revenue")
    )


def dq_value_drift(
    spark: SparkSession, source: Source, allowed_distance: float = 0.1
) -> DataFrame:
    """Compare each categorical column's distribution with the previous load month's, and flag drift.

    `distance` is the total variation distance: the fraction of rows that would have to change value for the
    distributions to match. This catches changes that volume and schema checks miss, such as a renamed status.
    """
    model = open_model(spark, source)
    group_keys = ["table_name", "column_name", "load_month"]
    values = union_all(
        unpivot_columns(name, model.raw(name), [LOADED_AT], columns)
        for name, columns in CODE_COLUMNS.items()
    )
    keys = alias_columns(
        load_month=F.trunc(F.to_date(LOADED_AT), "month"), value=normalize_text("value")
    )
    counts = materialize(
        aggregate(values, ["table_name", "column_name", *keys], rows=F.count("*"))
    )
    previous_counts = counts.withColumn(
        "load_month", F.add_months("load_month", 1)
    ).withColumnRenamed("rows", "before")
    paired_counts = aggregate(
        union_all([counts, previous_counts], fill_missing=True),
        [*group_keys, "value"],
        rows=zero_if_null(F.sum("rows")),
        before=zero_if_null(F.sum("before")),
    )
    totals = aggregate(
        paired_counts,
        group_keys,
        row_count=F.sum("rows"),
        previous_rows=F.sum("before"),
    )
    comparable_totals = totals.filter(
        (F.col("row_count") > 0) & (F.col("previous_rows") > 0)
    )
    share_diff = F.abs(share("rows", "row_count") - share("before", "previous_rows"))
    return aggregate(
        splittable_join(paired_counts, comparable_totals, group_keys, "inner"),
        totals.columns,
        distance=F.sum(share_diff) / 2,
        most_shifted_value=F.max_by("value", F.struct(share_diff, "value")),
        has_drifted=F.round(F.sum(share_diff) / 2, 9) > allowed_distance,
    )
