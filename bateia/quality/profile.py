"""Raw layer profiling: column statistics and unmapped spelling variants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.config import Spellings
from bateia.functions.columns import sql_name
from bateia.functions.numbers import zero_if_null
from bateia.functions.text import normalize_text
from bateia.layers.model import Source, open_model
from bateia.operators.shape import (
    aggregate,
    create_local_df,
    alias_columns,
    project,
    union_all,
)
from bateia.sources.audit import business_fields
from bateia.sources.schemas import FEED_SCHEMAS

# Shorter spellings are within two edits of too many abbreviations for a reliable suggestion.
MIN_SUGGESTION_LENGTH = 5
MAX_SUGGESTION_EDITS = 2


def unpivot_columns(
    table: str,
    df: DataFrame,
    id_columns: Sequence[str] = (),
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `value_columns` (default: all business fields) to `column_name` and `value`, keeping `id_columns`."""
    names = value_columns or business_fields(df)
    flattened = df.select(
        *id_columns, *(F.col(name).cast("string").alias(name) for name in names)
    )
    values = flattened.unpivot(
        list(id_columns), [sql_name(name) for name in names], "column_name", "value"
    )
    return values.withColumn("table_name", F.lit(table))


def dq_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute null, blank, padded and distinct counts and the maximum length for every raw column.

    Each table is scanned once. Values are pre-aggregated so each distinct value is evaluated only once.
    """
    model = open_model(spark, source)
    tables = {name: model.raw(name) for name in FEED_SCHEMAS}
    group_keys = ["table_name", "column_name"]
    values = union_all(unpivot_columns(name, df) for name, df in tables.items())
    counts = aggregate(values, [*group_keys, "value"], rows=F.count("*"))
    all_columns = create_local_df(
        spark,
        [(name, field) for name, df in tables.items() for field in business_fields(df)],
        "table_name string, column_name string",
    )

    def count_rows_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("rows"))))

    value, trimmed = F.col("value"), F.trim("value")
    return aggregate(
        union_all([counts, all_columns], fill_missing=True),
        group_keys,
        row_count=zero_if_null(F.sum("rows")),
        null_count=count_rows_where(value.isNull()),
        blank_count=count_rows_where(trimmed == ""),
        padded_count=count_rows_where((trimmed != "") & (trimmed != value)),
        distinct_count=F.count(value),
        max_length=F.max(F.length(value)),
    )


def dq_unmapped_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """List unmapped state and region spellings, suggesting the closest known spelling by edit distance."""
    model = open_model(spark, source)
    mapped_columns = [
        ("crm_customers", "estado", model.rules.state_codes),
        ("sellers", "regional_code", model.rules.region_codes),
    ]
    return union_all(
        _find_unmapped_spellings(
            model.raw(table), column, f"{table}.{column}", spellings
        )
        for table, column, spellings in mapped_columns
    )


def _find_unmapped_spellings(
    df: DataFrame, column: str, label: str, spellings: Spellings
) -> DataFrame:
    known_spellings = [
        text
        for canonical, variants in spellings.items()
        for text in (canonical, *variants)
    ]
    spelling = F.col("spelling")
    counts = aggregate(
        df, alias_columns(spelling=normalize_text(column)), row_count=F.count("*")
    )
    distances = [
        F.struct(
            *alias_columns(edits=F.levenshtein(spelling, F.lit(text)), text=F.lit(text))
        )
        for text in known_spellings
    ]
    best_match = F.array_min(F.array(*distances))
    is_close_match = (F.length(spelling) >= MIN_SUGGESTION_LENGTH) & (
        best_match["edits"] <= MAX_SUGGESTION_EDITS
    )
    return project(
        counts.filter(~spelling.isin("", *known_spellings)),
        source_column=F.lit(label),
        spelling=spelling,
        row_count="row_count",
        suggestion=F.when(is_close_match, best_match["text"]),
    )
