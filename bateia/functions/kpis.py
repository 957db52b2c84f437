"""Row-level business metrics and data quality checks. Flags are 0 or 1 so they can be summed."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bateia.config import DEFAULT_RULES
from bateia.functions.columns import ColumnOrName, as_column
from bateia.functions.numbers import AMOUNT_TYPE, zero_if_null


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return zero_if_null(condition.cast("int"))


def flag_equals(value: ColumnOrName, expected: object) -> Column:
    """Return 1 if the value equals `expected`, otherwise 0."""
    return flag(as_column(value) == expected)


def flag_above(value: ColumnOrName, threshold: int) -> Column:
    """Return 1 if the value exceeds the threshold, otherwise 0."""
    return flag(as_column(value) > threshold)


def lead_time_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar days from start to end, which may be negative. 23:00 to 01:00 counts as one day."""
    return F.datediff(end, start)


def net_revenue(
    status: ColumnOrName,
    amount: ColumnOrName,
    cancelled_status: str = DEFAULT_RULES.cancelled_status,
) -> Column:
    """Return the item amount, or zero if its status is cancelled or null."""
    is_cancelled_or_null = (
        F.coalesce(status, F.lit(cancelled_status)) == cancelled_status
    )
    return F.when(is_cancelled_or_null, 0).otherwise(as_column(amount))


def safe_ratio(amount: ColumnOrName, units: ColumnOrName) -> Column:
    """Return the amount per unit rounded to cents, or zero if `units` is zero or null."""
    units = zero_if_null(units)
    return (
        F.when(units == 0, 0).otherwise(F.try_divide(amount, units)).cast(AMOUNT_TYPE)
    )


def first_issue(checks: Mapping[str, Column]) -> Column:
    """Return the message of the first check whose condition is true, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, message) for message, condition in checks.items())
    )


def all_issues(checks: Mapping[str, Column]) -> Column:
    """Return comma-separated messages for all checks whose condition is true, or an empty string."""
    return F.concat_ws(
        ",", *(F.when(condition, message) for message, condition in checks.items())
    )
