"""Lenient numeric parsing and exact monetary arithmetic. Invalid values never fail a job."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bateia.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
WIDE_TOTAL_TYPE = "decimal(38,2)"
CENT = Decimal("0.01")

# Validate first: a bare cast accepts tabs and non-ASCII digits, and throws internally for every invalid value.
_MANTISSA_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_DECIMAL_PATTERN = rf"{_MANTISSA_PATTERN} *+\z"
_SCIENTIFIC_PATTERN = rf"({_MANTISSA_PATTERN})[eE]([+-]?+\d++) *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer with optional sign and surrounding spaces. Other input, such as '3.0', becomes null."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Parse a decimal-point number, rounding half away from zero. Return null on invalid input or overflow."""
    text = as_column(text)
    # Clamp the exponent, since rescaling 1e-999999999 would stall the task. Clamping does not change the result.
    limit = F.length(text) + precision
    exponent = F.greatest(
        F.least(
            F.regexp_extract(text, _SCIENTIFIC_PATTERN, 2).try_cast("double"), limit
        ),
        -limit,
    )
    clamped = F.concat(
        F.regexp_extract(text, _SCIENTIFIC_PATTERN, 1), F.lit("e"), exponent.cast("int")
    )
    number = F.when(text.rlike(_DECIMAL_PATTERN), text).when(
        text.rlike(_SCIENTIFIC_PATTERN), clamped
    )
    return number.try_cast(DecimalType(precision, scale).simpleString())


def parse_decimal_comma(text: ColumnOrName, strip_thousands: bool = False) -> Column:
    """Parse an amount with a point or comma as the decimal separator.

    '1.234,50' becomes null unless `strip_thousands` is set, which removes points from values containing a comma.
    """
    text = as_column(text)
    if strip_thousands:
        text = F.when(text.contains(","), F.replace(text, F.lit("."))).otherwise(text)
    return parse_decimal(F.replace(text, F.lit(","), F.lit(".")))


def parse_formatted_amount(text: ColumnOrName) -> Column:
    """Parse an amount that may contain spaces, points as thousands separators or an 'R$' prefix."""
    cleaned = F.regexp_replace(F.replace(text, F.lit(" ")), r"\A[Rr]\$", "")
    return parse_decimal_comma(cleaned, strip_thousands=True)


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with zero, preserving the numeric type."""
    return F.coalesce(number, F.lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, or zero if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def multiply_divide(
    count: Column, weight: Column, total: Column
) -> tuple[Column, Column]:
    """Return the exact quotient and remainder of `count * weight / total` for non-negative integers.

    `count` is a bigint, and `weight <= total` are decimals of up to 28 digits. The product can exceed
    Spark's 38-digit precision, so on 64-bit overflow this falls back to two-step long division in base 10**9.
    """

    def int_div(dividend: Column, divisor: Column) -> Column:
        return F.call_function("div", dividend, divisor)

    product = F.try_multiply(count, weight.try_cast("bigint"))
    bigint_total = total.try_cast("bigint")
    base = F.lit(10**9)
    high = int_div(count, base) * weight
    low = (high % total) * base + (count % base) * weight
    return (
        F.coalesce(
            int_div(product, bigint_total),
            int_div(high, total) * base + int_div(low, total),
        ),
        F.coalesce(product % bigint_total, low % total),
    )
