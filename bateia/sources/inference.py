"""Type inference as an aggregation: map each value to a bitmask of compatible types, then intersect per column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bateia.functions.times import parse_date_multi

# One bit per type, ordered from narrowest to widest.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def _type_mask(*types: str) -> int:
    return sum(_TYPE_BITS[name] for name in types)


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types that can represent the string as written, to aggregate with `bit_and`."""
    integer_mask = (
        F.when(value.try_cast("int").isNotNull(), _type_mask("int", "bigint", "double"))
        .when(value.try_cast("bigint").isNotNull(), _type_mask("bigint", "double"))
        .otherwise(_type_mask("double"))
    )
    numeric_mask = F.when(value.contains("."), _type_mask("double")).otherwise(
        integer_mask
    )
    return (
        F.when(value.rlike(r"\A[+-]?+\d++(?:\.\d++)?+\z"), numeric_mask)
        .when(parse_date_multi(value, ["yyyy-MM-dd"]).isNotNull(), _type_mask("date"))
        .when(value.isNotNull(), 0)
    )


def narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest type in the bitmask, or 'string' if the mask is zero or null."""
    candidates = [
        F.when(mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))
