"""String cleaning for IDs and labels. Only spaces are trimmed; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bateia.config import DEFAULT_RULES, Spellings
from bateia.functions.columns import ColumnOrName, as_column


def trim_only(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, preserving case."""
    return F.trim(text)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and uppercase the text. Join keys are compared in this form."""
    return F.upper(F.trim(text))


def canonicalize(
    text: ColumnOrName, spellings: Spellings, trim_first: bool = True
) -> Column:
    """Map known spelling variants to their canonical value. Other text is only normalized.

    With `trim_first=False`, variants with leading or trailing spaces do not match.
    """
    normalized = normalize_text(text)
    pairs = [
        F.lit(part)
        for canonical, variants in spellings.items()
        for variant in variants
        for part in (variant, canonical)
    ]
    if not pairs:
        return normalized
    canonical = F.try_element_at(
        F.create_map(*pairs), normalized if trim_first else F.upper(text)
    )
    return F.coalesce(canonical, normalized)


def rewrite_if_contains(text: ColumnOrName, substring: str, replacement: str) -> Column:
    """Return `replacement` if the normalized text contains `substring`, otherwise the normalized text."""
    normalized = normalize_text(text)
    return F.when(normalized.contains(substring), replacement).otherwise(normalized)


def default_if_null(text: ColumnOrName, default: str) -> Column:
    """Replace null with `default`, leaving empty strings unchanged."""
    return F.coalesce(text, F.lit(default))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def clean_str(
    text: ColumnOrName, missing_label: str = DEFAULT_RULES.missing_label
) -> Column:
    """Trim text for reporting, replacing null or blank values with `missing_label`."""
    return F.when(is_missing(text, blank=True), missing_label).otherwise(F.trim(text))


def is_missing(text: ColumnOrName, blank: bool = False) -> Column:
    """Check for null and, if `blank` is set, for empty or space-only strings. Never returns null."""
    is_null = as_column(text).isNull()
    return is_null | (F.trim(text) == "") if blank else is_null


def text_shape(text: ColumnOrName) -> Column:
    """Build a format mask, replacing letter runs with 'A' and digit runs with '9': 'R$ 12,50' becomes 'A$ 9,9'."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "A"), r"\d+", "9")
