"""Declarative data quality rules, and the quality gate that promotes only passing tables to the gold layer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bateia.errors import BateiaError
from bateia.functions.numbers import zero_if_null
from bateia.layers.model import Source, resolve_job_io
from bateia.operators.shape import (
    aggregate,
    create_local_df,
    alias_columns,
    project,
    union_all,
)
from bateia.session import run_concurrently
from bateia.storage.tables import StagedWrite
from bateia.storage.warehouse import Warehouse


class QualityGateError(BateiaError):
    """Raised when a rule exceeds the allowed failure rate, preventing the next layer from being built."""


@dataclass(frozen=True)
class RowRule:
    """Require every row to satisfy a SQL condition. A null result counts as a failure."""

    name: str
    table: str
    condition: str


@dataclass(frozen=True)
class UniqueRule:
    """Require non-null values of a column or SQL expression to be unique. All rows with a duplicated value fail."""

    name: str
    table: str
    key: str


@dataclass(frozen=True)
class ForeignKeyRule:
    """Require every row's key to match a `parent_key` value in the parent table. Null keys fail."""

    name: str
    table: str
    key: str
    parent: str
    parent_key: str


Rule = RowRule | UniqueRule | ForeignKeyRule
TableResolver = Callable[[str], DataFrame]

MAX_FAILURE_RATE = 0.05

STANDARD_RULES: tuple[Rule, ...] = (
    RowRule("date_present", "refined_fact_sales", "order_date IS NOT NULL"),
    RowRule("quantity_positive", "refined_fact_sales", "quantity > 0"),
    RowRule(
        "total_consistent",
        "refined_fact_sales",
        "nvl(abs(quantity * unit_price - total_item_value), 0) <= 0.01",
    ),
    ForeignKeyRule(
        "seller_known",
        "refined_fact_sales",
        "seller_id",
        "refined_dim_sellers",
        "seller_id",
    ),
    UniqueRule("order_unique", "refined_fact_logistics", "order_id"),
    RowRule(
        "severity_known",
        "refined_fact_occurrences",
        "severity IN ('LOW', 'MEDIUM', 'HIGH')",
    ),
)


def check_rules(
    spark: SparkSession, get_table: TableResolver, rules: Sequence[Rule]
) -> DataFrame:
    """Return checked and failed row counts per rule. All row rules for a table are evaluated in a single scan."""
    row_rules: dict[str, list[RowRule]] = {}
    results = [
        create_local_df(
            spark,
            [],
            "rule_name string, table_name string, checked_rows bigint, failed_rows bigint",
        )
    ]
    for rule in rules:
        if isinstance(rule, RowRule):
            row_rules.setdefault(rule.table, []).append(rule)
        else:
            results.append(_check_key_rule(get_table, rule))
    for table, table_rules in row_rules.items():
        row_count = F.count("*")
        outcomes = [
            F.struct(
                *_rule_result_columns(
                    rule, row_count, row_count - F.count_if(F.expr(rule.condition))
                )
            )
            for rule in table_rules
        ]
        results.append(
            get_table(table)
            .agg(F.array(*outcomes).alias("outcomes"))
            .select(F.inline("outcomes"))
        )
    return union_all(results)


def _rule_result_columns(rule: Rule, checked: Column, failed: Column) -> list[Column]:
    return alias_columns(
        rule_name=F.lit(rule.name),
        table_name=F.lit(rule.table),
        checked_rows=checked,
        failed_rows=failed,
    )


def _check_key_rule(
    get_table: TableResolver, rule: UniqueRule | ForeignKeyRule
) -> DataFrame:
    key_counts = aggregate(
        get_table(rule.table), alias_columns(key=F.expr(rule.key)), rows=F.count("*")
    )
    if isinstance(rule, UniqueRule):
        is_invalid = F.col("key").isNotNull() & (F.col("rows") > 1)
    else:
        parent_keys = project(
            get_table(rule.parent), key=F.expr(rule.parent_key), is_known=F.lit(True)
        ).distinct()
        key_counts = key_counts.join(parent_keys, "key", "left")
        is_invalid = F.col("is_known").isNull()
    return key_counts.agg(
        *_rule_result_columns(
            rule,
            zero_if_null(F.sum("rows")),
            zero_if_null(F.sum(F.when(is_invalid, F.col("rows")))),
        )
    )


def store_gate_report(
    warehouse: Warehouse,
    get_table: TableResolver,
    rules: Sequence[Rule],
    max_failure_rate: float,
) -> DataFrame:
    """Overwrite and return the quality gate report, with one row per rule."""
    passed = F.col("failed_rows") <= F.col("checked_rows") * F.lit(
        Decimal(str(max_failure_rate))
    )
    promoted = F.bool_and(passed).over(Window.partitionBy("table_name"))
    report = project(
        check_rules(warehouse.spark, get_table, rules),
        "*",
        rule_passed=passed,
        table_promoted=promoted,
    )
    return warehouse.gold.write_table(report, "dq_contract_report")


def enforce_rules(
    warehouse: Warehouse,
    get_table: TableResolver,
    rules: Sequence[Rule],
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> None:
    """Write the quality gate report and raise `QualityGateError` if any rule fails."""
    failed = (
        store_gate_report(warehouse, get_table, rules, max_failure_rate)
        .filter(~F.col("rule_passed"))
        .collect()
    )
    if failed:
        raise QualityGateError(
            "; ".join(
                f"{row.rule_name} fails {row.failed_rows} of {row.checked_rows}"
                for row in failed
            )
        )


def dq_contract_gate(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Validate tables and promote those that pass all their rules to gold as `approved_<table>`.

    A rule passes if its failure rate is at most `max_failure_rate`. A failing table keeps its last approved
    version. Tables that are not yet stored are staged before validation to avoid computing them twice.
    """
    model, warehouse = resolve_job_io(spark, source, warehouse)
    targets = {
        rule.table: warehouse.gold.table(f"approved_{rule.table}") for rule in rules
    }
    candidates = {name: model.table(name) for name in targets}

    def stage_table(name: str) -> StagedWrite:
        return targets[name].stage(candidates[name], evolve_schema=True)

    tables_to_stage = [name for name in targets if name not in model.stored]
    staged_writes = dict(
        zip(tables_to_stage, run_concurrently(spark, stage_table, tables_to_stage))
    )
    candidates |= {name: staged.rows for name, staged in staged_writes.items()}
    report = store_gate_report(
        warehouse,
        lambda name: candidates.get(name) or model.table(name),
        rules,
        max_failure_rate,
    )
    for name in {row.table_name for row in report.collect() if row.table_promoted}:
        targets[name].publish(staged_writes.get(name) or stage_table(name))
    return report
