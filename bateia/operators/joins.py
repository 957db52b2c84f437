"""Equi-joins that let Spark split hot keys across tasks.

Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read directly from
a shuffle. The right side of a lookup has usually just been grouped by the join key, so Spark reuses that
partitioning and all rows for a hot key, or all null keys, end up in one task. Adding a seeded hash of the
key to the join condition leaves the result unchanged but forces separate shuffles that AQE can split.

Spark broadcasts the right side when it is small enough, and shuffles otherwise.
"""

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.functions.columns import sql_name, quote_identifiers, sql_text

JoinKeys = str | Sequence[str] | Mapping[str, str]

HOT_KEY_MIN_SHARE = 0.001


def _condition(
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    label: str,
    null_safe: bool = False,
) -> str:
    seed = zlib.crc32(label.encode())
    predicates = [
        f"{a} {'<=>' if null_safe else '='} {b}" for a, b in zip(left_keys, right_keys)
    ]
    return " AND ".join(
        [
            *predicates,
            f"hash({', '.join(left_keys)}, {seed}) = hash({', '.join(right_keys)}, {seed})",
        ]
    )


def build_join_condition(left_alias: str, right_alias: str, keys: Sequence[str]) -> str:
    """Build the ON clause for a splittable join between two SQL table aliases."""
    qualified_keys = [
        [quote_identifiers([key], alias) for key in keys]
        for alias in (left_alias, right_alias)
    ]
    return _condition(*qualified_keys, label=right_alias)


def splittable_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, null_safe: bool = False
) -> DataFrame:
    """Join on shared key names or a mapping of left to right names, then drop the right-side join keys."""
    if not isinstance(on, Mapping):
        on = {key: key for key in ([on] if isinstance(on, str) else on)}
    right_key_aliases = {key: f"_right_{key}" for key in on.values()}
    condition = _condition(
        [sql_name(key) for key in on],
        [sql_name(key) for key in right_key_aliases.values()],
        label=",".join([how, *right.columns]),
        null_safe=null_safe,
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), F.expr(condition), how
    ).drop(*right_key_aliases.values())


def attach_lookup(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, null_safe: bool = False
) -> DataFrame:
    """Left-join the non-key columns of `lookup` onto `rows`. Duplicate lookup keys produce one row per match."""
    return splittable_join(rows, lookup, on, "left", null_safe)


def drop_orphans(rows: DataFrame, parent: DataFrame, on: JoinKeys) -> DataFrame:
    """Keep rows whose join key exists in `parent`. Duplicate parent keys do not duplicate rows."""
    return splittable_join(rows, _distinct_keys(parent, on), on, "left_semi")


def find_orphans(rows: DataFrame, parent: DataFrame, on: JoinKeys) -> DataFrame:
    """Return rows whose join key is null or missing from `parent`."""
    return splittable_join(rows, _distinct_keys(parent, on), on, "left_anti")


def skew_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join to a lookup with unique string keys, using a broadcast join for hot keys to avoid skew.

    AQE detects skew by compressed size, so it misses hot keys with near-identical rows. Instead, one pass finds
    keys with more than `HOT_KEY_MIN_SHARE` of the rows. Those rows avoid the shuffle by joining to a broadcast
    of their lookup rows, of which there are at most `1 / HOT_KEY_MIN_SHARE`. `rows` is scanned three times.
    """
    hot_keys = [
        value
        for value in rows.freqItems([key], HOT_KEY_MIN_SHARE).first()[0]
        if value is not None
    ]
    is_hot_key = F.expr(
        f"{sql_name(key)} IN ({', '.join(map(sql_text, hot_keys))})"
        if hot_keys
        else "false"
    )
    hot_joined_df = splittable_join(
        rows.filter(is_hot_key), F.broadcast(lookup.filter(is_hot_key)), key, "inner"
    )
    return splittable_join(rows.filter(~is_hot_key), lookup, key, "inner").unionByName(
        hot_joined_df
    )


def _distinct_keys(parent: DataFrame, on: JoinKeys) -> DataFrame:
    keys = (
        [on] if isinstance(on, str) else on.values() if isinstance(on, Mapping) else on
    )
    return parent.select(*keys).distinct()
