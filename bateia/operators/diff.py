"""Row-level diff between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.functions.kpis import all_issues, first_issue
from bateia.operators.shape import project


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with its latest values and a `change` of 'inserted', 'deleted' or 'updated'.

    Both snapshots must have the same columns and unique, non-null keys. Updates list their `changed_columns`.
    """
    value_cols = [name for name in after.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")
    joined = project(before, *keys, _old=F.struct(*value_cols)).join(
        project(after, *keys, _new=F.struct(*value_cols)), list(keys), "full"
    )
    changed_columns = all_issues(
        {name: ~old[name].eqNullSafe(new[name]) for name in value_cols}
    )
    changes = project(
        joined.filter(~old.eqNullSafe(new)),
        *keys,
        change=first_issue(
            {"inserted": old.isNull(), "deleted": new.isNull(), "updated": F.lit(True)}
        ),
        changed_columns=F.when(old.isNotNull() & new.isNotNull(), changed_columns),
        last=F.coalesce(new, old),
    )
    return changes.select(*keys, "change", "changed_columns", "last.*")
