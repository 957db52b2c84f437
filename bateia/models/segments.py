"""K-means customer segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.numbers import money_sum
from bateia.layers.model import Source, resolve_job_io
from bateia.operators.shape import aggregate, create_local_df
from bateia.session import run_concurrently
from bateia.storage.scratch import materialize
from bateia.storage.warehouse import Warehouse

RFM_COLUMNS = ("recency_days", "order_count", "net_revenue")
SEGMENT_TABLE = "customer_segment_centres"

# Measured in standard deviations. Customers in the same cell become one weighted point during training.
_GRID_CELL_WIDTH = 0.05
_SEEDS = (1, 2, 3)
_MIN_STDDEV = 1e-9


def _log_transform(column: str) -> Column:
    return F.log1p(F.greatest(F.col(column).cast("double"), F.lit(0.0)))


@dataclass(frozen=True)
class Segmentation:
    """The RFM scaling parameters and standardized cluster centres needed to assign customers to segments."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def coordinates(self) -> list[Column]:
        """Return the log-transformed, standardized RFM features. Zero-variance features are set to zero."""
        return [
            (
                (_log_transform(column) - mean) / stddev
                if stddev > _MIN_STDDEV
                else F.lit(0.0)
            )
            for column, mean, stddev in zip(RFM_COLUMNS, self.means, self.deviations)
        ]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of each customer's nearest cluster centre."""
        point = F.col("_point")
        distances = F.array(
            *(
                sum((point[axis] - value) ** 2 for axis, value in enumerate(centre))
                for centre in self.centres
            )
        )
        segment = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        features_df = customers.withColumn("_point", F.array(*self.coordinates()))
        return features_df.withColumn("segment", segment).drop("_point")

    def store(self, warehouse: Warehouse) -> None:
        """Save this segmentation, overwriting the previous one."""
        schema = "means array<double>, deviations array<double>, centres array<array<double>>"
        df = create_local_df(
            warehouse.spark, [(self.means, self.deviations, self.centres)], schema
        )
        warehouse.gold.write_table(df, SEGMENT_TABLE)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "Segmentation":
        """Load the most recently saved segmentation."""
        return cls(*warehouse.gold.read_table(SEGMENT_TABLE).first())


def fit_segmentation(customers: DataFrame, segments: int) -> Segmentation:
    """Fit k-means with several seeds and keep the lowest-cost centres, sorted by ascending monetary value.

    Training runs on a grid of weighted cells, whose size does not grow with the number of customers.
    """
    log_features = [_log_transform(column) for column in RFM_COLUMNS]
    stats = [
        F.array(*(F.coalesce(agg_func(x), F.lit(0.0)) for x in log_features))
        for agg_func in (F.avg, F.stddev_pop)
    ]
    scaler = Segmentation(
        *customers.agg(*stats).first(), centres=[[0.0] * len(RFM_COLUMNS)]
    )
    if not any(stddev > _MIN_STDDEV for stddev in scaler.deviations):
        return scaler
    features = scaler.coordinates()
    cells = aggregate(
        customers,
        [
            F.floor(feature / _GRID_CELL_WIDTH).alias(column)
            for column, feature in zip(RFM_COLUMNS, features)
        ],
        features=F.array(*(F.avg(feature) for feature in features)),
        weight=F.count("*"),
    )
    cells = materialize(
        cells.select(array_to_vector(F.col("features")).alias("features"), "weight")
    )
    models = run_concurrently(
        customers.sparkSession,
        lambda seed: KMeans(
            k=segments,
            seed=seed,
            weightCol="weight",
            solver="row",
            maxIter=100,
            tol=0.005,
        ).fit(cells),
        _SEEDS,
    )
    centres = [
        centre.tolist()
        for centre in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]
    return replace(scaler, centres=sorted(centres, key=lambda centre: centre[-1]))


def customer_value_segments(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    as_of: date = date(2026, 1, 1),
    segments: int = 5,
    retrain: bool = True,
) -> DataFrame:
    """Segment customers by RFM, using orders from the calendar start up to, but excluding, `as_of`.

    With `retrain=False`, customers are assigned to the saved segments, so segment definitions stay stable.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    in_period = (F.col("order_date") >= model.rules.calendar_start) & (
        F.col("order_date") < as_of
    )
    customers = aggregate(
        model.orders.filter(
            (F.col("is_cancelled") == 0) & F.col("customer_id").isNotNull() & in_period
        ),
        ["customer_id"],
        recency_days=F.datediff(F.lit(as_of), F.max("order_date")),
        order_count=F.count("*"),
        net_revenue=money_sum("net_revenue"),
    )
    if not retrain:
        return Segmentation.load(warehouse).assign(customers)
    customers = materialize(customers)
    segmentation = fit_segmentation(customers, segments)
    segmentation.store(warehouse)
    return segmentation.assign(customers)
