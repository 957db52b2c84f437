"""DataFrame reshaping helpers: aliased projections, unions and flattening."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bateia.functions.columns import ColumnOrName, as_column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column with its keyword name, for use in `select` and `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def project(
    rows: DataFrame, /, *kept: ColumnOrName, **columns: ColumnOrName
) -> DataFrame:
    """Select the `kept` columns unchanged, followed by the aliased `columns`."""
    return rows.select(*kept, *alias_columns(**columns))


def aggregate(
    rows: DataFrame, keys: Sequence[ColumnOrName], /, **measures: Column
) -> DataFrame:
    """Group by `keys` and compute each measure, aliased with its keyword name."""
    return rows.groupBy(*keys).agg(*alias_columns(**measures))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill_missing` is set, fill missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def repeat_rows(rows: DataFrame, count_col: str, chunk_size: int = 2_000) -> DataFrame:
    """Repeat each row by its positive `count_col` value. Large counts are chunked and repartitioned first."""
    offsets = F.sequence(
        F.lit(0).cast("long"), F.col(count_col) - 1, F.lit(chunk_size).cast("long")
    )
    # Chunks are tiny compared with their exploded output, so Spark must not coalesce their partitions.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = rows.withColumn("_start", F.explode(offsets)).repartition(
        num_partitions, *rows.columns, "_start"
    )
    copies = F.array_repeat(
        F.lit(0),
        F.least(F.col(count_col) - F.col("_start"), F.lit(chunk_size)).cast("int"),
    )
    return chunks_df.withColumn("_start", F.explode(copies)).drop("_start", count_col)


def get_leaf_field_names(schema: StructType, prefix: str = "") -> list[str]:
    """Return the dot-separated paths of all non-struct fields."""
    names = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            names += get_leaf_field_names(field.dataType, f"{prefix}{field.name}.")
        else:
            names.append(prefix + field.name)
    return names


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side records, using Arrow to bypass Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, record)) for record in records], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
