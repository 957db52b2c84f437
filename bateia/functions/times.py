"""Strict multi-format date and timestamp parsing, independent of the session time zone.

Calling Spark's datetime parser once per format throws a JVM exception for every mismatch.
Instead, a regex detects the format, the fields are rearranged into ISO order, and one cast validates them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bateia.config import DATE_FORMATS, TIME_FORMATS
from bateia.functions.columns import ColumnOrName, as_column

_ISO_LAYOUT = "yyyy-MM-ddTHH:mm:ss"
_FIELD = re.compile("(yyyy|MM|dd|HH|mm|ss)")
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _reformat_to_iso(text: Column, fmt: str) -> Column:
    """Reformat text as ISO if it exactly matches the layout of `fmt`, otherwise return null."""
    layout = fmt.replace("'", "")
    fields = _FIELD.findall(layout)
    if len(fields) < 3 or set(fields) != set(
        _FIELD.findall(_ISO_LAYOUT)[: len(fields)]
    ):
        raise ValueError(
            f"{fmt!r} must hold yyyy, MM and dd, and may add HH, mm and ss"
        )
    pattern = _FIELD.sub(
        lambda match: _YEAR if match[0] == "yyyy" else r"\d\d", re.escape(layout)
    )
    matches_format = text.rlike(rf"\A{pattern}\z")
    if _ISO_LAYOUT.startswith(layout):
        return F.when(matches_format, text)
    parts = [
        (
            F.substring(text, layout.index(part) + 1, len(part))
            if part in fields
            else F.lit(part)
        )
        for part in _FIELD.split(_ISO_LAYOUT)[1 : 2 * len(fields)]
    ]
    return F.when(matches_format, F.concat(*parts))


def _parse(value: ColumnOrName, formats: Sequence[str], data_type: str) -> Column:
    text = as_column(value).cast("string")
    return F.coalesce(*(_reformat_to_iso(text, fmt) for fmt in formats)).try_cast(
        data_type
    )


def parse_date_multi(
    value: ColumnOrName, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse a date that exactly matches one of the fixed-width `formats`, or return null if invalid."""
    return _parse(value, formats, "date")


def parse_timestamp_multi(
    value: ColumnOrName, formats: Sequence[str] = TIME_FORMATS
) -> Column:
    """Parse a timestamp_ntz exactly matching one of `formats`, or return null if invalid. Dates parse as midnight."""
    return _parse(value, formats, "timestamp_ntz")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp, with optional fraction and offset, as UTC timestamp_ntz; null if invalid."""
    text = F.trim(text)
    # Add missing seconds, since Spark only parses a zone offset after the seconds field.
    instant = F.regexp_replace(text, r"([T ]\d\d:\d\d)(?!:)", "$1:00").try_cast(
        "timestamp_ltz"
    )
    return F.coalesce(
        F.when(
            text.rlike(rf"\A{_ISO_DATE}(?:{_ISO_TIME})?\z"),
            text.try_cast("timestamp_ntz"),
        ),
        F.when(
            text.rlike(rf"\A{_ISO_DATE}{_ISO_TIME}{_ISO_ZONE}\z"),
            to_utc_timestamp_ntz(instant),
        ),
    )


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a timestamp_ntz in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_literal("1970-01-01")
    )


def timestamp_ntz_literal(value: object) -> Column:
    """Create a timestamp_ntz literal from a date, naive datetime or ISO string."""
    return F.lit(str(value)).cast("timestamp_ntz")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours between two timestamp_ntz values."""
    return (as_column(end) - as_column(start)).cast("bigint") / 3600
