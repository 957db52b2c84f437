"""Infer quality gate rules by profiling historical loads of the raw tables.

A single pass counts each column's values in past and recent loads, and all other statistics are
derived from those counts. Rules are inferred from past loads only, so the recent loads act as a
holdout set that shows whether a rule would have produced false positives.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bateia.functions.columns import sql_text
from bateia.functions.text import empty_to_null, normalize_text, text_shape
from bateia.layers.model import Source, resolve_job_io
from bateia.operators.joins import attach_lookup
from bateia.operators.shape import (
    aggregate,
    create_local_df,
    alias_columns,
    project,
    union_all,
)
from bateia.plans.loads import loaded_after
from bateia.quality.gate import RowRule, UniqueRule
from bateia.quality.profile import unpivot_columns
from bateia.sources.schemas import FEED_SCHEMAS, LOADED_AT
from bateia.storage.scratch import materialize
from bateia.storage.warehouse import Warehouse

# Fraction of values excluded from each tail when inferring a range.
RANGE_TAIL_QUANTILE = 0.001

RULE_TYPES = ("completeness", "uniqueness", "range", "value_set", "format")
_COLUMN_KEYS = ["table_name", "column_name"]


def _number_sql(column: str) -> str:
    return f"try_cast(replace({column}, ',', '.') AS decimal(18,2))"


@dataclass(frozen=True)
class RuleProposal:
    """A candidate rule for a raw column. `test` is the SQL predicate suffix, e.g. 'BETWEEN 0 AND 64'."""

    table_name: str
    column_name: str
    rule_type: str
    test: str
    withheld: str | None

    def expression(self) -> str | None:
        """Return the quality gate SQL: a row predicate, a key expression for uniqueness, or None if withheld."""
        if self.withheld:
            return None
        text_expr = f"nullif(upper(trim({self.column_name})), '')"
        return (
            text_expr
            if self.rule_type == "uniqueness"
            else self._condition(text_expr, _number_sql(self.column_name))
        )

    def keeps(self, count_column: str) -> str:
        """Return a SQL predicate for whether a value passes the rule, given its frequency in `count_column`."""
        if self.rule_type == "uniqueness":
            return f"value IS NULL OR {count_column} <= 1"
        return self._condition("value", "number")

    def _condition(self, text_expr: str, number_expr: str) -> str:
        return f"nvl({number_expr if self.rule_type == 'range' else text_expr} {self.test}, true)"


def dq_suggest_contract_rules(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    max_failure_rate: float = 0.05,
    holdout_fraction: float = 0.2,
    min_support: float = 0.001,
) -> DataFrame:
    """Propose completeness, uniqueness, value-set, format and range rules for every raw column.

    The last `holdout_fraction` of each table's load period is held out. A rule is proposed if its failure
    rate on the earlier rows is at most `max_failure_rate`; `holds` is true if the holdout also meets that
    threshold. Withheld rules are listed with a null expression and a reason in `withheld_because`. Value
    sets and formats include only entries that repeat and cover at least `min_support` of a column's
    non-null values; anything rarer counts as a violation.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    counts = _count_values(
        {name: model.raw(name) for name in FEED_SCHEMAS}, holdout_fraction
    )
    profiles = _profile_columns(counts, min_support)
    candidates = [
        rule
        for profile in profiles
        for rule in _propose_rules(profile, 1 - max_failure_rate, min_support)
    ]
    rules = create_local_df(
        spark,
        [
            (
                rule.table_name,
                rule.column_name,
                rule.rule_type,
                rule.expression(),
                rule.withheld,
            )
            for rule in candidates
        ],
        "table_name string, column_name string, rule_type string, expression string, withheld_because string",
    )
    proposals = [rule for rule in candidates if not rule.withheld]
    report = rules.join(
        _evaluate_proposals(counts, proposals), [*_COLUMN_KEYS, "rule_type"]
    ).select(
        F.format_string("%s.%s:%s", *_COLUMN_KEYS, "rule_type").alias("rule_name"),
        "*",
        (F.col("recent_failure_share") <= max_failure_rate).alias("holds"),
    )
    return warehouse.gold.write_table(report, "dq_suggested_rules", evolve_schema=True)


def to_gate_rules(proposals: DataFrame) -> list[RowRule | UniqueRule]:
    """Convert the given proposals to rules for `dq_contract_gate`, skipping withheld ones."""
    return [
        (UniqueRule if row.rule_type == "uniqueness" else RowRule)(
            row.rule_name, row.table_name, row.expression
        )
        for row in proposals.dropna(subset="expression").collect()
    ]


def _count_values(
    tables: Mapping[str, DataFrame], holdout_fraction: float
) -> DataFrame:
    """Count each column's normalized values in `past` and `recent` loads. A single load counts as `past`."""
    load_periods = union_all(
        project(df, name=F.lit(name), first=F.min(LOADED_AT), last=F.max(LOADED_AT))
        for name, df in tables.items()
    )
    values = []
    for name, first_load, last_load in load_periods.collect():
        cutoff = (
            (last_load - (last_load - first_load) * holdout_fraction).isoformat()
            if first_load
            else None
        )
        values.append(
            unpivot_columns(
                name,
                tables[name].withColumn("_is_recent", loaded_after(cutoff)),
                ["_is_recent"],
            )
        )
    counts = aggregate(
        union_all(values),
        [*_COLUMN_KEYS, empty_to_null(normalize_text("value")).alias("value")],
        past=F.count_if(~F.col("_is_recent")),
        recent=F.count_if("_is_recent"),
    )
    number = F.when(
        F.col("value").rlike(r"\A[+-]?[\d.,]+(E[+-]?\d{1,4})?\z"),
        F.expr(_number_sql("value")),
    )
    return materialize(
        counts.withColumns({"shape": text_shape("value"), "number": number})
    )


def _count_rows_where(condition: Column, count_column: str = "past") -> Column:
    return F.sum(F.when(condition, F.col(count_column)).otherwise(0))


def _profile_columns(counts: DataFrame, min_support: float) -> list[Row]:
    """Profile each column's past loads: counts, range, and up to `1 / min_support` frequent values and formats."""
    past_counts = counts.filter(F.col("past") > 0)
    is_not_null = F.col("value").isNotNull()
    number = F.col("number").cast("double")
    # Round away from zero to powers of two to limit the memory used by the exact percentile.
    magnitude = F.signum(number) * F.pow(
        2, F.ceil(F.log2(F.greatest(F.abs(number), F.lit(1.0))))
    )
    column_stats = aggregate(
        past_counts,
        _COLUMN_KEYS,
        all_rows=F.sum("past"),
        filled=_count_rows_where(is_not_null),
        repeated=_count_rows_where(is_not_null & (F.col("past") > 1)),
        numeric=_count_rows_where(number.isNotNull()),
        limits=F.percentile(
            magnitude, [RANGE_TAIL_QUANTILE, 1 - RANGE_TAIL_QUANTILE], F.col("past")
        ),
    )
    column_stats = materialize(column_stats)
    value_counts = project(
        past_counts.filter(is_not_null),
        *_COLUMN_KEYS,
        trait=F.lit("value"),
        text="value",
        rows="past",
    )
    format_counts = aggregate(
        past_counts.filter(is_not_null),
        [*_COLUMN_KEYS, *alias_columns(trait=F.lit("shape"), text="shape")],
        rows=F.sum("past"),
    )
    candidates = attach_lookup(
        value_counts.unionByName(format_counts), column_stats, _COLUMN_KEYS
    )
    frequent_items = aggregate(
        candidates.filter(
            F.col("rows") >= F.greatest(F.col("filled") * min_support, F.lit(2))
        ),
        _COLUMN_KEYS,
        usual=F.collect_list(F.struct("trait", "text", "rows")),
    )
    return column_stats.join(frequent_items, _COLUMN_KEYS, "left").collect()


def _propose_rules(
    profile: Row, min_pass_rate: float, min_support: float
) -> Iterator[RuleProposal]:
    """Yield one proposal per rule type, marking those with a pass rate below `min_pass_rate` as withheld."""

    def build_proposal(
        rule_type: str, predicate: str, passed: int, total: int, description: str
    ) -> RuleProposal:
        reason = None
        if not profile.filled:
            reason = "the column has no values"
        elif passed < min_pass_rate * total:
            reason = f"only {passed} of {total} {description}"
        return RuleProposal(
            profile.table_name, profile.column_name, rule_type, predicate, reason
        )

    def get_frequent_items(item_type: str) -> dict[str, int]:
        return {
            entry.text: entry.rows
            for entry in profile.usual or []
            if entry.trait == item_type
        }

    non_null_count, (low, high) = profile.filled, profile.limits or (0, 0)
    range_sql = f"BETWEEN {min(low, 0):.0f} AND {max(high, 0):.0f}"
    yield build_proposal(
        "completeness",
        "IS NOT NULL",
        non_null_count,
        profile.all_rows,
        "rows have a value",
    )
    yield build_proposal(
        "uniqueness",
        "",
        non_null_count - profile.repeated,
        non_null_count,
        "values occur just once",
    )
    yield build_proposal(
        "range", range_sql, profile.numeric, non_null_count, "values are numbers"
    )

    value_counts = get_frequent_items("value")
    format_counts = get_frequent_items("shape")
    patterns = [
        re.escape(fmt).replace("A", r"\p{L}+").replace("9", r"\d+")
        for fmt in sorted(format_counts)
    ]
    value_set_sql = f"IN ({', '.join(map(sql_text, sorted(value_counts)))})"
    format_sql = "RLIKE " + sql_text(rf"\A({'|'.join(patterns)})\z")
    support_text = f"that recurs and makes up {min_support:.1%} or more"
    yield build_proposal(
        "value_set",
        value_set_sql,
        sum(value_counts.values()),
        non_null_count,
        f"rows have a value {support_text}",
    )
    yield build_proposal(
        "format",
        format_sql,
        sum(format_counts.values()),
        non_null_count,
        f"values have a shape {support_text}",
    )


def _evaluate_proposals(
    counts: DataFrame, proposals: Sequence[RuleProposal]
) -> DataFrame:
    """Compute past and recent row counts and failure rates for each column and rule type."""
    proposals_by_type = defaultdict(list)
    for proposal in proposals:
        proposals_by_type[proposal.rule_type].append(proposal)

    def compute_failure_rate(rule_type: str, period: str) -> Column:
        cases = [
            f"WHEN {sql_text(f'{rule.table_name}.{rule.column_name}')} THEN NOT ({rule.keeps(period)})"
            for rule in proposals_by_type[rule_type]
        ]
        is_violation = (
            F.expr(f"CASE full_name {' '.join(cases)} END") if cases else F.lit(None)
        )
        return F.try_divide(
            F.sum(is_violation.cast("int") * F.col(period)), F.sum(period)
        )

    outcomes = [
        F.struct(
            F.lit(rule_type).alias("rule_type"),
            F.sum("past").alias("past_rows"),
            compute_failure_rate(rule_type, "past").alias("past_failure_share"),
            F.sum("recent").alias("recent_rows"),
            compute_failure_rate(rule_type, "recent").alias("recent_failure_share"),
        )
        for rule_type in RULE_TYPES
    ]
    labelled_counts = counts.withColumn("full_name", F.concat_ws(".", *_COLUMN_KEYS))
    column_outcomes = aggregate(
        labelled_counts, _COLUMN_KEYS, outcomes=F.array(*outcomes)
    )
    return column_outcomes.select(*_COLUMN_KEYS, F.inline("outcomes"))
