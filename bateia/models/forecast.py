"""Seasonal forecast of weekly revenue per product category.

Weekly revenue per category is too noisy to estimate seasonality: a single large order can double it.
Total item volume across categories is stable, so it is forecast instead, by scaling last year's weekly
volume by year-over-year growth. That forecast is then multiplied by each category's median ratio of
revenue to total volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bateia.functions.numbers import money_sum, share, zero_if_null
from bateia.layers.model import Source, open_model
from bateia.operators.shape import aggregate, alias_columns, project
from bateia.reports.revenue import daily_category_revenue
from bateia.storage.scratch import materialize

YEAR_WEEKS = 52
BASELINE_WEEKS = 8


def forecast_category_revenue(
    spark: SparkSession,
    source: Source,
    history_start: date = date(2024, 1, 1),
    forecast_start: date = date(2025, 9, 29),
    horizon_weeks: int = 12,
) -> DataFrame:
    """Forecast weekly net revenue per category, alongside actuals and a baseline (the prior eight weeks' mean).

    Weeks start on the weekday of `forecast_start`. The forecast uses only data from before that date.
    """
    weeks = range(-((forecast_start - history_start).days // 7), horizon_weeks)
    series = _build_weekly_series(
        daily_category_revenue(open_model(spark, source)), forecast_start, weeks
    )
    category_window = Window.partitionBy("category")
    week = F.col("week")

    def in_lookback(week_count: int, value: Column) -> Column:
        return F.when(week.between(-week_count, -1), value)

    past_volume = F.when((week < 0) & (F.col("volume") > 0), F.col("volume"))
    prev_week, same_week, next_week = (
        F.lag(past_volume, YEAR_WEEKS + offset).over(category_window.orderBy(week))
        for offset in (1, 0, -1)
    )
    series = series.withColumn(
        "last_year",
        (
            F.coalesce(prev_week, same_week)
            + 2 * same_week
            + F.coalesce(next_week, same_week)
        )
        / 4,
    )
    yoy_growth = F.median(in_lookback(YEAR_WEEKS, share("volume", "last_year"))).over(
        category_window
    )
    recent_volume = F.avg(in_lookback(BASELINE_WEEKS, F.col("volume"))).over(
        category_window
    )
    expected_volume = F.coalesce(F.col("last_year") * yoy_growth, recent_volume)
    revenue_per_item = F.median(
        in_lookback(YEAR_WEEKS, share("revenue", "volume"))
    ).over(category_window)
    forecasts = project(
        series,
        "category",
        "week",
        week_start=F.date_add(F.lit(forecast_start), week * 7),
        actual_revenue="revenue",
        baseline_revenue=F.avg(in_lookback(BASELINE_WEEKS, F.col("revenue")))
        .over(category_window)
        .cast("double"),
        forecast_revenue=F.greatest(revenue_per_item * expected_volume, F.lit(0.0)),
    )
    return forecasts.filter(week >= 0).drop("week")


def _build_weekly_series(
    daily_sales: DataFrame, forecast_start: date, weeks: range
) -> DataFrame:
    """Build a zero-filled series of category revenue and total volume over `weeks` for categories with history."""
    week = F.col("week")
    weekly_sales = aggregate(
        daily_sales,
        [
            "category",
            *alias_columns(
                week=F.floor(F.datediff("order_date", F.lit(forecast_start)) / 7).cast(
                    "int"
                )
            ),
        ],
        items=F.sum("item_count"),
        revenue=money_sum("net_revenue"),
    )
    weekly_sales = materialize(
        weekly_sales.filter(
            F.col("category").isNotNull() & week.between(weeks[0], weeks[-1])
        )
    )
    all_weeks = F.explode(F.sequence(F.lit(weeks[0]), F.lit(weeks[-1])))
    week_spine = (
        weekly_sales.filter(week < 0)
        .select("category")
        .distinct()
        .withColumn("week", all_weeks)
    )
    return project(
        week_spine.join(weekly_sales, ["category", "week"], "left"),
        "category",
        "week",
        revenue=zero_if_null("revenue"),
        volume=zero_if_null(F.sum("items").over(Window.partitionBy("week"))),
    )
