"""Reconciliation between the source tables and the warehouse facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.logic import any_of, all_not_null
from fleetmart.operators.rows import inline_rows, get_shuffle_partitions, sum_columns
from fleetmart.records import Tables
from fleetmart.schemas import LOGBOOK
from fleetmart.sources.reject_files import FAILED_KEY
from fleetmart.star import facts, measures
from fleetmart.star.dimensions import get_dimension_ids
from fleetmart.star.model import REPORTING, UTILIZATION, Field, StarTable


def reconcile_measure_totals(tables: Tables) -> DataFrame:
    """Sum each measure at source and after null and foreign key checks, rounding and capping."""
    tables = measures.with_activity_summary(tables)
    daily_measures = measures.totals_to_measures(measures.compute_daily_totals(tables))
    checked_df = facts.check_foreign_keys(
        daily_measures, UTILIZATION, get_dimension_ids(tables)
    )
    report_totals = measures.compute_report_totals(tables[LOGBOOK])
    return _aggregate_measure_totals(
        checked_df, UTILIZATION, accepted=~all_not_null(FAILED_KEY)
    ).unionByName(
        _aggregate_measure_totals(
            report_totals, REPORTING, accepted=all_not_null(*REPORTING.key_names)
        )
    )


def compute_validation_impact(
    raw_fact: DataFrame, validated_fact: DataFrame
) -> DataFrame:
    """Return deltas (validated minus raw) for utilization rows removed or changed by validation."""

    def apply_sign(fact: DataFrame, sign: int) -> DataFrame:
        signed_measures = [(F.col(name) * sign).alias(name) for name in measure_names]
        return fact.select(
            *UTILIZATION.key_names, F.lit(sign > 0).alias("survives"), *signed_measures
        )

    measure_names = UTILIZATION.measure_names
    has_changed = any_of(F.col(name) != 0 for name in measure_names)
    # Repartition so the comparison runs in a separate stage from the ones that build the two facts.
    # The partition count is explicit because Spark would otherwise coalesce partitions by compressed
    # size, which for these rows of small numbers is a fraction of the memory the aggregation needs.
    return (
        apply_sign(validated_fact, 1)
        .unionByName(apply_sign(raw_fact, -1))
        .repartition(get_shuffle_partitions(raw_fact), *UTILIZATION.key_names)
        .groupBy(*UTILIZATION.key_names)
        .agg(F.bool_or("survives").alias("survives"), *sum_columns(measure_names))
        .filter(~F.col("survives") | has_changed)
        .select(
            *UTILIZATION.key_names,
            F.when(F.col("survives"), "changed").otherwise("removed").alias("effect"),
            *(F.col(name).cast("int") for name in measure_names),
        )
    )


def _aggregate_measure_totals(
    df: DataFrame, fact: StarTable, accepted: Column
) -> DataFrame:
    def sum_if(condition: Column, value: Column, dtype: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast(dtype)

    def build_row(measure: Field) -> dict[str, object]:
        value = F.col(measure.name)
        return {
            "measure_name": measure.name,
            "source_total": sum_if(F.lit(True), value, "double"),
            "keyed_total": sum_if(all_not_null(*fact.key_names), value, "double"),
            "accepted_total": sum_if(accepted, value, "double"),
            "rounded_total": sum_if(accepted, facts.round_measure(measure), "long"),
            "stored_total": sum_if(
                accepted, facts.round_and_cap(measure, fact), "long"
            ),
        }

    return df.agg(inline_rows(map(build_row, fact.measures)))
