"""Customer reports: health, segmentation, cohort retention and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bateia.functions.numbers import money_sum, share, zero_if_null
from bateia.functions.text import clean_str
from bateia.layers.model import Source, open_model
from bateia.layers.refined import CLIENT_ATTRIBUTES, clean_clients
from bateia.operators.asof import join_as_of
from bateia.operators.components import connected_components
from bateia.operators.dedupe import dedupe
from bateia.operators.joins import attach_lookup
from bateia.operators.near_duplicates import one_edit_links
from bateia.operators.shape import aggregate, alias_columns, project
from bateia.sources.schemas import LOADED_AT
from bateia.storage.scratch import materialize


def customer_health_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per known customer with order, revenue, delay and support ticket metrics."""
    model = open_model(spark, source)
    order_metrics = aggregate(
        model.orders,
        ["customer_id"],
        order_count=F.count("*"),
        cancelled_orders=F.sum("is_cancelled"),
        delayed_orders=F.sum("is_delayed"),
        net_revenue=money_sum("net_revenue"),
        first_order_date=F.min("order_date"),
        last_order_date=F.max("order_date"),
    )
    tickets = aggregate(
        model.gold_fct_customer_experience.dropna(subset="ticket_id"),
        ["customer_id", "ticket_id"],
        is_critical=F.max("is_critical"),
    )
    ticket_metrics = aggregate(
        tickets,
        ["customer_id"],
        ticket_count=F.count("*"),
        critical_tickets=F.sum("is_critical"),
    )
    measures = (
        "order_count",
        "cancelled_orders",
        "delayed_orders",
        "net_revenue",
        "ticket_count",
        "critical_tickets",
    )
    return (
        model.refined_dim_clients.select(
            "customer_id", "customer_name", "segment", "state"
        )
        .join(order_metrics, "customer_id", "left")
        .join(ticket_metrics, "customer_id", "left")
        .withColumns({name: zero_if_null(name) for name in measures})
    )


def revenue_by_client_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate customers, orders and net revenue by state, segment and company size, with share of state revenue."""
    model = open_model(spark, source)
    attributes = ["state", "segment", "company_size"]
    cleaned_columns = {
        name: clean_str(name, model.rules.missing_label) for name in attributes
    }
    customer_totals = aggregate(
        model.order_totals,
        ["customer_id"],
        order_count=F.count("order_id"),
        net_revenue=money_sum("net_revenue"),
    )
    segment_totals = aggregate(
        customer_totals.join(
            project(model.refined_dim_clients, "customer_id", **cleaned_columns),
            "customer_id",
            "left",
        ),
        attributes,
        customer_count=F.count("customer_id"),
        order_count=F.sum("order_count"),
        net_revenue=money_sum("net_revenue"),
    )
    state_revenue = F.sum("net_revenue").over(Window.partitionBy("state"))
    return segment_totals.withColumn("state_share", share("net_revenue", state_revenue))


def revenue_by_segment_history(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders and revenue by the customer's CRM segment as of the order date and by current segment.

    Reporting by current segment reclassifies a customer's entire history on every change; rows where the
    two segments differ show the impact. The segment is null if the customer was not in the CRM at the
    time, or if the order has no customer or date, so totals reconcile with the sales fact table.
    """
    model = open_model(spark, source)
    segment = clean_str("segment", model.rules.missing_label)
    daily_keys = ["customer_id", "order_date"]
    crm_records = clean_clients(model.raw("crm_customers"), model.rules).withColumn(
        "order_date", F.to_date(LOADED_AT)
    )
    segment_history = dedupe(
        crm_records, daily_keys, [LOADED_AT, *CLIENT_ATTRIBUTES]
    ).withColumn("segment_at_order", segment)
    daily_totals = aggregate(
        model.order_totals,
        daily_keys,
        order_count=F.count("order_id"),
        net_revenue=money_sum("net_revenue"),
    )
    enriched = join_as_of(
        materialize(daily_totals),
        segment_history,
        "customer_id",
        "order_date",
        "segment_at_order",
    )
    current_segments = project(
        model.refined_dim_clients, "customer_id", current_segment=segment
    )
    return aggregate(
        attach_lookup(enriched, current_segments, "customer_id"),
        ["segment_at_order", "current_segment"],
        customer_count=F.count_distinct("customer_id"),
        order_count=F.sum("order_count"),
        net_revenue=money_sum("net_revenue"),
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    model = open_model(spark, source)
    purchases = model.orders.filter(model.is_purchase()).dropna(subset="customer_id")
    active_months = aggregate(
        purchases,
        ["customer_id", *alias_columns(month=F.trunc("order_date", "month"))],
        net_revenue=money_sum("net_revenue"),
    ).withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cohorts = aggregate(
        active_months,
        [
            "cohort_month",
            *alias_columns(
                months_since=F.months_between("month", "cohort_month").cast("int")
            ),
        ],
        active_customers=F.count("*"),
        net_revenue=money_sum("net_revenue"),
    )
    # Every customer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return project(
        cohorts,
        "cohort_month",
        "months_since",
        cohort_size=cohort_size,
        active_customers="active_customers",
        retention=share("active_customers", cohort_size),
        net_revenue="net_revenue",
    )


def client_duplicate_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers in the same city whose names are identical or transitively linked by single edits.

    The cluster ID is its smallest customer ID. Exact matches are deduplicated first, so each name is
    a single graph node however often it occurs.
    """
    clients = open_model(spark, source).refined_dim_clients.filter(
        F.col("customer_id") != ""
    )
    match_keys = ["city", "customer_name"]
    clients = materialize(clients.select("customer_id", *match_keys))
    candidates = clients.filter((F.col("city") != "") & (F.col("customer_name") != ""))
    distinct_names = materialize(
        aggregate(candidates, match_keys, first_id=F.min("customer_id"))
    )
    components = connected_components(
        one_edit_links(distinct_names, "first_id", *match_keys), "node", "hub"
    )

    joined = attach_lookup(
        attach_lookup(clients, distinct_names, match_keys),
        components,
        {"first_id": "node"},
    )
    members = materialize(
        project(
            joined,
            "customer_id",
            cluster_id=F.coalesce("root", "first_id", "customer_id"),
        )
    )
    return attach_lookup(
        members,
        aggregate(members, ["cluster_id"], cluster_size=F.count("*")),
        "cluster_id",
    )
