"""Helpers for referencing columns and quoting SQL identifiers and literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, or return a Column unchanged. Dotted names access struct fields."""
    return F.col(value) if isinstance(value, str) else value


def sql_name(name: str) -> str:
    """Quote an identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str], table: str | None = None) -> str:
    """Return a comma-separated list of quoted identifiers, optionally qualified by a table alias."""
    prefix = f"{table}." if table else ""
    return ", ".join(prefix + sql_name(name) for name in names)


def sql_text(value: str) -> str:
    """Return a Spark SQL string literal, escaping dollar signs to prevent `${...}` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
