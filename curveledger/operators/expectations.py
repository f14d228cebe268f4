"""Data-quality rules: named SQL predicates that warn, drop the row or fail the update.

A predicate that evaluates to null is a violation. Every rule is counted on the whole input, before any row is dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, when

from curveledger.functions.sql_text import literal

RULE_COUNTS_TYPE = (
    "array<struct<name: string, passed_records: bigint, failed_records: bigint>>"
)
RULE_SUMMARY_SCHEMA = (
    "input_rows bigint, fatal_rows bigint, accepted_rows bigint, broken_rules array<string>, "
    f"rule_counts {RULE_COUNTS_TYPE}"
)


class Action(str, Enum):
    """The action to take when a rule is violated."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate that every row should satisfy."""

    name: str
    predicate: str
    action: Action

    def __post_init__(self) -> None:
        object.__setattr__(self, "action", Action(self.action))

    def holds(self) -> Column:
        """Return whether a row satisfies the rule. Never null."""
        return passes_all_rules([self])


class RuleViolation(Exception):
    """Raised when rows violate a fail rule. ``failures`` maps each violated rule to its failed row count."""

    def __init__(self, failures: dict[str, int]):
        super().__init__(
            "; ".join(
                f"{name} failed on {row_count} row(s)"
                for name, row_count in failures.items()
            )
        )
        self.failures = failures


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Return whether a row satisfies all the rules. Never null."""
    return expr(f"{_conjunction_sql(rules)} IS TRUE")


def filter_accepted(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass all drop and fail rules. The predicates are pushed down to the scan unchanged."""
    return df.filter(
        _conjunction_sql(_filter_by_action(rules, Action.DROP, Action.FAIL))
    )


def filter_rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows ``filter_accepted`` excludes, with all their ``failed_rules`` and the most severe ``action``."""
    failed_rules = _matching_names_sql(
        {rule.name: _violation_sql([rule]) for rule in rules}
    )
    is_fatal = expr(_violation_sql(_filter_by_action(rules, Action.FAIL)))
    return df.filter(
        _violation_sql(_filter_by_action(rules, Action.DROP, Action.FAIL))
    ).withColumns(
        {
            "failed_rules": expr(failed_rules),
            "action": when(is_fatal, Action.FAIL.value).otherwise(Action.DROP.value),
        }
    )


def summarize_rules(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all rules in one aggregation, returning one row per group with the columns of ``RULE_SUMMARY_SCHEMA``.

    ``fatal_rows`` counts rows that violate a fail rule; ``broken_rules`` lists the fail rules violated in the group.
    """
    columns = _rule_summary_columns(
        rules,
        failed=[f"count_if({_violation_sql([rule])})" for rule in rules],
        total="count(*)",
        fatal=f"count_if({_violation_sql(_filter_by_action(rules, Action.FAIL))})",
        kept=f"count_if({_conjunction_sql(_filter_by_action(rules, Action.DROP, Action.FAIL))})",
    )
    return df.groupBy(*group_by).agg(*columns)


def merge_rule_summaries(
    summaries_df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Roll up summaries of the same rules into coarser groups, without rescanning the input rows."""
    failed_counts = [
        f"sum(rule_counts[{index}].failed_records)" for index in range(len(rules))
    ]
    columns = _rule_summary_columns(
        rules, failed_counts, "sum(input_rows)", "sum(fatal_rows)", "sum(accepted_rows)"
    )
    return summaries_df.groupBy(*group_by).agg(*columns)


def rule_counts(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and rule, with ``rule_name``, ``passed_records`` and ``failed_records``."""
    return (
        summarize_rules(df, rules, group_by)
        .select(*group_by, inline("rule_counts"))
        .withColumnRenamed("name", "rule_name")
    )


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the accepted rows, or raise ``RuleViolation`` if any row violates a fail rule.

    The check runs eagerly. A lazy assertion could be pruned from the plan, or fail partway through a write.
    """
    summary = summarize_rules(df, rules).first()
    if summary.broken_rules:
        failed_counts = {
            count.name: count.failed_records for count in summary.rule_counts
        }
        raise RuleViolation(
            {name: failed_counts[name] for name in summary.broken_rules}
        )
    return filter_accepted(df, rules)


def _filter_by_action(rules: Sequence[Rule], *actions: Action) -> list[Rule]:
    return [rule for rule in rules if rule.action in actions]


def _conjunction_sql(rules: Sequence[Rule]) -> str:
    return "(" + (" AND ".join(f"({rule.predicate})" for rule in rules) or "true") + ")"


def _violation_sql(rules: Sequence[Rule]) -> str:
    return f"{_conjunction_sql(rules)} IS NOT TRUE"


def _matching_names_sql(conditions: dict[str, str]) -> str:
    array_exprs = [
        f"IF({condition}, array({literal(name)}), array())"
        for name, condition in conditions.items()
    ]
    return f"concat({', '.join(['array()::array<string>', *array_exprs])})"


def _rule_summary_columns(
    rules: Sequence[Rule], failed: list[str], total: str, fatal: str, kept: str
) -> list[Column]:
    count_structs = [
        f"named_struct('name', {literal(rule.name)}, 'passed_records', {total} - {count}, 'failed_records', {count})"
        for rule, count in zip(rules, failed)
    ]
    fail_conditions = {
        rule.name: f"{count} > 0"
        for rule, count in zip(rules, failed)
        if rule.action is Action.FAIL
    }
    return [
        expr(f"{total} AS input_rows"),
        expr(f"{fatal} AS fatal_rows"),
        expr(f"{kept} AS accepted_rows"),
        expr(f"{_matching_names_sql(fail_conditions)} AS broken_rules"),
        expr(f"array({', '.join(count_structs)}) AS rule_counts"),
    ]
