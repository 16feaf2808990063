"""Engine for declaring, applying and reporting on business rules. The rules are in `rulebook`."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.logic import is_true, all_not_null
from fleetmart.operators.rows import inline_rows, union_all
from fleetmart.records import Tables

FAILED_RULE = "failed_rule"


@dataclass(frozen=True, eq=False)
class Rule:
    """A condition that the rows of one table must meet."""

    rule_id: str
    table: str
    demand: str
    """Human-readable description of the rule."""
    columns: Sequence[str]
    """Required columns. The rule is skipped if any are missing."""
    broken: Column
    """Predicate that is true for violating rows. Null counts as a pass."""
    prepare: Callable[[DataFrame, Tables], DataFrame] | None = None
    """Adds the cross-row context that `broken` needs. A step shared by several rules runs once."""
    consults: Mapping[str, Sequence[str]] = field(default_factory=dict)
    """Required columns in other tables, keyed by table name."""
    removes: bool = True
    """False if violating rows are retained, e.g. when `prepare` repairs them."""
    lists_values: bool = False
    """Whether to report the distinct invalid values of the rule's first column."""

    def applies_to(self, tables: Tables) -> bool:
        """Return whether all required tables and columns are present."""
        required_columns = {self.table: self.columns, **self.consults}
        return all(
            name in tables and set(columns) <= set(tables[name].columns)
            for name, columns in required_columns.items()
        )


def get_applicable_rules(
    table: str, tables: Tables, rules: Sequence[Rule]
) -> list[Rule]:
    """Return the rules that can be applied to a table, in order."""
    return [rule for rule in rules if rule.table == table and rule.applies_to(tables)]


def apply_rules(table: str, tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Add `failed_rule` to every row of a table: the first rule that rejects it, or null.

    Rows are flagged rather than filtered, so adjacent row-level rules collapse into one projection.
    Columns added by the rules' `prepare` steps are retained.
    """
    df = tables[table].withColumn(FAILED_RULE, F.lit(None).cast("string"))
    applied_steps = set()
    for rule in get_applicable_rules(table, tables, rules):
        if rule.prepare and rule.prepare not in applied_steps:
            df = rule.prepare(df, tables)
            applied_steps.add(rule.prepare)
        if rule.removes:
            first_failure = F.coalesce(FAILED_RULE, F.when(rule.broken, rule.rule_id))
            df = df.withColumn(FAILED_RULE, first_failure)
    return df


def violations(table: str, tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per record and violated rule, evaluating each rule independently.

    Records are not rejected between rules, so no rule masks another. Duplicate deliveries of a
    record are not a source error and are counted once.
    """
    independent_rules = [
        replace(rule, removes=False)
        for rule in get_applicable_rules(table, tables, rules)
    ]
    records = apply_rules(
        table, {**tables, table: tables[table].distinct()}, independent_rules
    )
    violated_rule_ids = F.array(
        *(F.when(rule.broken, rule.rule_id) for rule in independent_rules)
    )
    return records.select(
        F.lit(table).alias("table_name"),
        "src_seq",
        F.explode(violated_rule_ids).alias("rule_id"),
    ).filter(all_not_null("rule_id"))


def kept(validated_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns from the rows that passed validation."""
    return validated_df.filter(~all_not_null(FAILED_RULE)).select(*columns)


def rejected(validated_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and `failed_rule` from the rows that failed validation."""
    return validated_df.filter(all_not_null(FAILED_RULE)).select(*columns, FAILED_RULE)


def build_rule_report(
    spark: SparkSession, validated_tables: Tables, tables: Tables, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with its checked row count, violation count and status.

    `validated_tables` holds the `apply_rules` output for each of the `tables`; each is read once.
    """
    rules_by_table = {
        name: get_applicable_rules(name, tables, rules) for name in validated_tables
    }
    reports = [
        validated_tables[name].agg(inline_rows(_rule_count_rows(table_rules)))
        for name, table_rules in rules_by_table.items()
        if table_rules
    ]
    skipped_rules = [rule for rule in rules if not rule.applies_to(tables)]
    if skipped_rules:
        null_long = F.lit(None).cast("long")
        reports.append(
            spark.range(1).select(
                inline_rows(_report_row(r, null_long, null_long) for r in skipped_rules)
            )
        )
    status = (
        F.when(~all_not_null("checked"), "skipped")
        .when(F.col("violations") > 0, "violated")
        .otherwise("passed")
    )
    return union_all(reports).withColumn("status", status)


def count_rejected_values(validated_df: DataFrame, rule: Rule) -> DataFrame:
    """Count the rows rejected by a rule, grouped by the rule's first column."""
    rejected_df = validated_df.filter(F.col(FAILED_RULE) == rule.rule_id)
    return rejected_df.groupBy(rule.columns[0]).agg(F.count("*").alias("row_count"))


def _rule_count_rows(rules: Sequence[Rule]) -> list[dict[str, object]]:
    report_rows = []
    for index, rule in enumerate(rules):
        earlier_rule_ids = [other.rule_id for other in rules[:index]]
        is_checked = ~is_true(F.col(FAILED_RULE).isin(earlier_rule_ids))
        is_violation = (
            F.col(FAILED_RULE) == rule.rule_id
            if rule.removes
            else is_checked & rule.broken
        )
        report_rows.append(
            _report_row(rule, F.count_if(is_checked), F.count_if(is_violation))
        )
    return report_rows


def _report_row(
    rule: Rule, checked_count: Column, violation_count: Column
) -> dict[str, object]:
    return {
        "rule_id": rule.rule_id,
        "table_name": rule.table,
        "checked": checked_count,
        "violations": violation_count,
    }
