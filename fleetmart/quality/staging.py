"""Write business rule validation results to the clean, quarantine and report zones."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.quality.rules import (
    Rule,
    apply_rules,
    kept,
    count_rejected_values,
    rejected,
    get_applicable_rules,
)
from fleetmart.records import Tables
from fleetmart.session import map_tables_concurrently, run_concurrently
from fleetmart.sources.scratch import materialize
from fleetmart.sources.zones import Staging


def validate_table(
    table_name: str, tables: Tables, rules: Sequence[Rule], staging: Staging
) -> DataFrame:
    """Stage valid rows, quarantine invalid ones, and return all rows with validation results."""
    applicable_rules = get_applicable_rules(table_name, tables, rules)
    validated_df = apply_rules(table_name, tables, rules)
    if any(rule.prepare for rule in applicable_rules):
        # Cross-row rules require a shuffle; materialize to avoid repeating it for each output.
        validated_df = materialize(validated_df)
    columns = tables[table_name].columns
    writes = [
        partial(staging.clean.write, table_name, kept(validated_df, columns)),
        partial(staging.quarantine.write, table_name, rejected(validated_df, columns)),
    ]
    for rule in applicable_rules:
        if rule.lists_values:
            report_name = f"invalid_{rule.columns[0]}"
            writes.append(
                partial(
                    staging.reports.write,
                    report_name,
                    count_rejected_values(validated_df, rule),
                )
            )
    run_concurrently(staging.spark, writes)
    return validated_df


def filter_valid_tables(
    spark: SparkSession, tables: Tables, rules: Sequence[Rule]
) -> Tables:
    """Materialize each table's valid rows as a scratch table. Rejected rows are not stored."""

    def materialize_valid_rows(table_name: str) -> DataFrame:
        return materialize(
            kept(apply_rules(table_name, tables, rules), tables[table_name].columns)
        )

    return map_tables_concurrently(spark, tables, materialize_valid_rows)
