"""Revenue variance reports: restatements since period close and year-over-year changes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.numbers import (
    AMOUNT_TYPE,
    WIDE_TOTAL_TYPE,
    money_sum,
    zero_if_null,
)
from bateia.layers.model import Source, open_model
from bateia.layers.refined import HEADER_PRECEDENCE
from bateia.operators.shape import aggregate
from bateia.plans.loads import loaded_before


def revenue_restatement(
    spark: SparkSession, source: Source, closed_on: date = date(2025, 7, 1)
) -> DataFrame:
    """Reconcile each closed month's revenue as reported on `closed_on` with its current revenue.

    Differences come from late-arriving items and from header updates that move an order to another
    month: reported + late + moved in - moved out = current.
    """
    model = open_model(spark, source)
    loaded_before_close = loaded_before(closed_on)
    revenue = F.col("net_revenue")
    amounts = aggregate(
        model.items,
        ["order_id"],
        reported=money_sum(F.when(loaded_before_close, revenue)),
        late=money_sum(F.when(~loaded_before_close, revenue)),
    )
    header = F.struct(*HEADER_PRECEDENCE)
    order_months = aggregate(
        model.header_versions,
        ["order_id"],
        then=F.trunc(F.max(F.when(loaded_before_close, header))["order_date"], "month"),
        now=F.trunc(F.max(header)["order_date"], "month"),
    )
    orders = amounts.join(order_months, "order_id").withColumn(
        "moved", ~F.col("then").eqNullSafe(F.col("now"))
    )
    unpivoted = orders.unpivot(
        ["reported", "late", "moved"], ["then", "now"], "as_of", "order_month"
    )

    is_current = F.col("as_of") == "now"
    moved = F.col("moved")
    reported = F.col("reported")
    late = F.col("late")
    return aggregate(
        unpivoted.filter(F.last_day("order_month") < closed_on),
        ["order_month"],
        reported_revenue=money_sum(F.when(~is_current, reported)),
        late_revenue=money_sum(F.when(is_current, late)),
        moved_in=money_sum(F.when(is_current & moved, reported)),
        moved_out=money_sum(F.when(~is_current & moved, reported)),
        current_revenue=money_sum(F.when(is_current, reported + late)),
    )


def revenue_price_volume_bridge(
    spark: SparkSession, source: Source, year: int = 2025
) -> DataFrame:
    """Split each category's year-over-year revenue change into volume, price, assortment and returns effects.

    For a product sold in both years, the volume effect is the change in units at the prior year's average
    price, and the remainder is the price effect. Returns and items without a quantity have no price,
    so their change is reported separately. Revenue for both years reconciles with the sales fact table.
    """
    model = open_model(spark, source)
    order_year = F.year("order_date")
    quantity = F.col("quantity")
    revenue = F.col("net_revenue")
    is_sale = (F.col("is_cancelled") == 0) & (quantity > 0) & revenue.isNotNull()
    product_totals = aggregate(
        model.sales.filter(order_year.isin(year - 1, year)),
        ["product_id"],
        former_total=money_sum(F.when(order_year < year, revenue)),
        former_units=F.sum(F.when(is_sale & (order_year < year), quantity)),
        former=money_sum(F.when(is_sale & (order_year < year), revenue)),
        total=money_sum(F.when(order_year == year, revenue)),
        units=F.sum(F.when(is_sale & (order_year == year), quantity)),
        current=money_sum(F.when(is_sale & (order_year == year), revenue)),
    )

    def sum_as_wide_decimal(amount: Column) -> Column:
        return zero_if_null(F.sum(amount)).cast(WIDE_TOTAL_TYPE)

    prior_year_price = F.try_divide("former", "former_units").cast(AMOUNT_TYPE)
    volume_effect = (F.col("units") - F.col("former_units")) * prior_year_price
    return aggregate(
        product_totals.join(model.products, "product_id", "left"),
        ["category"],
        previous_revenue=money_sum("former_total"),
        volume_effect=sum_as_wide_decimal(volume_effect),
        price_effect=sum_as_wide_decimal(
            F.col("current") - F.col("former") - volume_effect
        ),
        new_products=money_sum(F.when(F.isnull("former_units"), F.col("current"))),
        dropped_products=money_sum(F.when(F.isnull("units"), -F.col("former"))),
        returns_and_other=money_sum(
            F.col("total") - F.col("current") - F.col("former_total") + F.col("former")
        ),
        net_revenue=money_sum("total"),
    )
