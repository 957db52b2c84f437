"""Window functions for skewed groups that may be too large for one task.

A Spark window sorts each group in a single task. `SlicedWindows` produces the same results by range
partitioning the groups, computing within each partition, and carrying one value across each boundary.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bateia.functions.columns import ColumnOrName
from bateia.functions.numbers import zero_if_null
from bateia.operators.joins import attach_lookup, splittable_join
from bateia.operators.shape import aggregate
from bateia.storage.scratch import materialize

MAX_GROUP_ROWS = 100_000
TASK_ROWS = 250_000

Order = Sequence[ColumnOrName]
_SLICE = "_slice"


class GroupWindows:
    """Standard Spark windows partitioned by `keys`.

    Sort keys are ascending with nulls first and must be unique within a group. Values must be non-null.
    """

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def attach(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join a lookup table that has at most one row per group."""
        return rows.join(lookup_df, self.keys, "left")

    def totals(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the group total of each value."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )

    def running(self, rows: DataFrame, order_by: Order, **values: Column) -> DataFrame:
        """Add the running total of each value within its group, including the current row."""
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )

    def previous(
        self, rows: DataFrame, order_by: Order, name: str, value: Column
    ) -> DataFrame:
        """Add the previous row's value (lag), or null for the group's first row."""
        return self._neighbour(rows, order_by, name, value, 1)

    def following(
        self, rows: DataFrame, order_by: Order, name: str, value: Column
    ) -> DataFrame:
        """Add the next row's value (lead), or null for the group's last row."""
        return self._neighbour(rows, order_by, name, value, -1)

    def _neighbour(
        self, rows: DataFrame, order_by: Order, name: str, value: Column, offset: int
    ) -> DataFrame:
        return rows.withColumn(
            name,
            F.lag(value, offset).over(
                Window.partitionBy(*self.keys).orderBy(*order_by)
            ),
        )


class SlicedWindows(GroupWindows):
    """Skew-tolerant windows that distribute each group across as many tasks as its size requires."""

    def attach(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return attach_lookup(rows, lookup_df, self.keys)

    def totals(self, rows: DataFrame, **values: Column) -> DataFrame:
        totals_df = aggregate(
            rows, self.keys, **{name: F.sum(value) for name, value in values.items()}
        )
        return attach_lookup(rows, totals_df, self.keys, null_safe=True)

    def running(self, rows: DataFrame, order_by: Order, **values: Column) -> DataFrame:
        sliced_df = self._slice(rows, order_by)
        slice_keys = [*self.keys, _SLICE]
        prior_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = {
            f"_before_{name}": F.sum(F.sum(value)).over(prior_slices)
            for name, value in values.items()
        }
        partial_df = GroupWindows(slice_keys).running(sliced_df, order_by, **values)
        joined_df = self._attach_carry(
            partial_df, aggregate(sliced_df, slice_keys, **offsets)
        )
        running_totals = {
            name: F.col(name) + zero_if_null(f"_before_{name}") for name in values
        }
        return joined_df.withColumns(running_totals).drop(*offsets)

    def _neighbour(
        self, rows: DataFrame, order_by: Order, name: str, value: Column, offset: int
    ) -> DataFrame:
        sliced_df = self._slice(rows, order_by)
        slice_keys = [*self.keys, _SLICE]
        boundary_value = (F.max_by if offset > 0 else F.min_by)(
            value, F.struct(*order_by)
        )
        carry_value = F.lag(boundary_value, offset).over(
            Window.partitionBy(*self.keys).orderBy(_SLICE)
        )
        partial_df = GroupWindows(slice_keys)._neighbour(
            sliced_df, order_by, name, value, offset
        )
        joined_df = self._attach_carry(
            partial_df, aggregate(sliced_df, slice_keys, _across=carry_value)
        )
        return joined_df.withColumn(name, F.coalesce(name, "_across")).drop("_across")

    def _slice(self, rows: DataFrame, order_by: Order) -> DataFrame:
        """Tag rows with their range partition ID. Bounds are sampled, so materialize to keep the IDs stable."""
        return materialize(
            rows.repartitionByRange(*self.keys, *order_by).withColumn(
                _SLICE, F.spark_partition_id()
            )
        )

    def _attach_carry(self, rows: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Broadcast join the carry rows: at most one per partition, since only one group can span a boundary."""
        non_null_df = carry_df.filter(F.col(carry_df.columns[-1]).isNotNull())
        return attach_lookup(
            rows, F.broadcast(non_null_df), [*self.keys, _SLICE], null_safe=True
        ).drop(_SLICE)


def apply_group_windows(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupWindows], DataFrame],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply `transform` with sliced windows to groups above `max_group_rows`, and standard windows to the rest.

    A first pass counts the rows per key. All steps on non-skewed groups share one shuffle. Each step
    buffers a task's rows again, so that shuffle gets at least one partition per `TASK_ROWS` rows.
    """
    spark = rows.sparkSession
    counts_df = rows.groupBy(*keys).count()
    total_rows, max_count = counts_df.select(
        zero_if_null(F.sum("count")), zero_if_null(F.max("count"))
    ).first()

    def apply_standard_windows(df: DataFrame) -> DataFrame:
        if total_rows <= TASK_ROWS * spark.sparkContext.defaultParallelism:
            return transform(df.repartition(*keys), GroupWindows(keys))
        # Use at least the session's shuffle partition count, or a join would trigger another shuffle.
        num_partitions = max(
            -(-total_rows // TASK_ROWS),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return transform(df.repartition(num_partitions, *keys), GroupWindows(keys))

    if max_count <= max_group_rows:
        return apply_standard_windows(rows)
    hot_keys_df = materialize(
        counts_df.filter(F.col("count") > max_group_rows).select(*keys)
    )
    regular_df, skewed_df = (
        splittable_join(rows, hot_keys_df, keys, how, null_safe=True)
        for how in ("anti", "semi")
    )
    return apply_standard_windows(regular_df).unionByName(
        transform(materialize(skewed_df), SlicedWindows(keys))
    )
