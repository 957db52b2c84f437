"""Partitioning jobs for the sales fact: a read-optimized copy partitioned by month, and quarterly backfills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.numbers import money_sum
from bateia.layers.model import Source, resolve_job_io
from bateia.operators.clustering import z_order
from bateia.operators.shape import aggregate, project, union_all
from bateia.plans.build import ensure_tables_stored
from bateia.plans.loads import model_as_of
from bateia.plans.restating import (
    FACT,
    ORDER_COLUMNS,
    SALES,
    last_changes,
    model_of_orders,
    order_mentions,
    restated_tables,
)
from bateia.storage.warehouse import Warehouse

MONTHLY_TABLE = "gold_fct_sales_by_month"

_QUARTER = "_quarter_start"


def gold_sales_partitioned_layout(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the sales fact partitioned by order month and Z-ordered by product and seller.

    Range partitioning splits a large month or a skewed product across several files,
    while a small month gets one. Returns statistics for each partition.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    fact = ensure_tables_stored(
        model, warehouse, ["gold_fct_sales_master"]
    ).gold_fct_sales_master
    keyed_df = fact.withColumns(
        {
            "order_month": F.substring(
                F.col("order_date").cast("string"), 1, len("yyyy-MM")
            ),
            "_cell": z_order(fact, ["product_id", "seller_id"]),
        }
    )
    sort_keys = ["order_month", "_cell", "product_id", "seller_id", "order_date"]
    clustered_df = (
        keyed_df.repartitionByRange(*sort_keys, F.hash(*fact.columns))
        .sortWithinPartitions(*sort_keys)
        .drop("_cell")
    )
    stored_df = warehouse.gold.table(MONTHLY_TABLE).replace(
        clustered_df, evolve_schema=True, partition_by="order_month"
    )
    return aggregate(
        stored_df.withColumn("file", F.input_file_name()),
        ["order_month"],
        row_count=F.count("*"),
        net_revenue=money_sum("net_revenue"),
        file_count=F.count_distinct("file"),
    )


def backfill_sales_quarter(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    quarter_start: date = date(2025, 4, 1),
    first_load_before: date = date(2025, 7, 1),
) -> DataFrame:
    """Backfill one quarter of the gold sales fact, and return before and after totals for every quarter.

    Only orders whose latest header falls in the quarter are rebuilt, and no other data files are rewritten.
    The refined sales table is also updated if it exists. A missing fact table is first created from
    the rows loaded before `first_load_before`, partitioned by quarter.
    """
    if quarter_start.day != 1 or quarter_start.month % 3 != 1:
        raise ValueError(f"{quarter_start} is not the first day of a quarter")
    model, warehouse = resolve_job_io(spark, source, warehouse)
    fact = warehouse.gold.table(FACT)
    sales = warehouse.refined.table(SALES)
    quarter = F.trunc("order_date", "quarter")
    if not fact.exists():
        initial_df = model_as_of(
            model, first_load_before
        ).gold_fct_sales_master.withColumn(_QUARTER, quarter)
        fact.replace(initial_df.hint("rebalance", _QUARTER), partition_by=_QUARTER)
    before_df = fact.read()

    in_quarter = f"order_date >= DATE '{quarter_start}' AND order_date < add_months(DATE '{quarter_start}', 3)"
    quarter_model = model_of_orders(model, model.headers.filter(in_quarter))
    raw_tables = {name: quarter_model.raw(name) for name in ORDER_COLUMNS}
    restated = restated_tables(
        quarter_model, last_changes(order_mentions(raw_tables)), raw_tables
    )
    if sales.exists():
        sales.apply(restated[SALES], replacing=in_quarter)
    backfilled_df = fact.apply(
        restated[FACT].withColumn(_QUARTER, quarter), replacing=in_quarter
    )

    # The other quarters' files are unchanged, so a single scan provides both their before and after totals.
    in_before = F.col("was")
    in_after = F.col("stays")
    revenue = F.col("net_revenue")
    tagged_dfs = [
        project(
            before_df,
            "order_date",
            revenue,
            was=F.lit(True),
            stays=F.expr(f"({in_quarter}) IS NOT TRUE"),
        ),
        project(
            backfilled_df, "order_date", revenue, was=F.lit(False), stays=F.lit(True)
        ),
    ]
    return aggregate(
        union_all(tagged_dfs),
        [quarter.alias("quarter_start")],
        rows_before=F.count_if(in_before),
        rows_after=F.count_if(in_after),
        revenue_before=money_sum(F.when(in_before, revenue)),
        revenue_after=money_sum(F.when(in_after, revenue)),
    )
