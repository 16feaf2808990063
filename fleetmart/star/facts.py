"""Build fact tables from unrounded measures by checking foreign keys, rounding and capping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.logic import first_matching_label, is_true, all_not_null
from fleetmart.operators.joins import flag_existing_keys, lookup_join
from fleetmart.operators.rows import inline_rows
from fleetmart.records import Tables
from fleetmart.schemas import LOGBOOK
from fleetmart.sources.reject_files import FAILED_KEY
from fleetmart.sources.scratch import materialize
from fleetmart.star.dimensions import get_dimension_ids
from fleetmart.star.measures import (
    totals_to_measures,
    compute_daily_totals,
    count_monthly_reports,
    with_activity_summary,
)
from fleetmart.star.model import (
    AIRCRAFT,
    DAYS,
    REPORTING,
    UTILIZATION,
    Field,
    StarTable,
)


def build_unrounded_fact(fact: StarTable, tables: Tables) -> DataFrame:
    """Build a fact's rows from the source tables, before key checks, rounding and capping."""
    if fact == UTILIZATION:
        return totals_to_measures(compute_daily_totals(tables)).filter(
            all_not_null(*fact.key_names)
        )
    return count_monthly_reports(tables[LOGBOOK])


def check_foreign_keys(
    df: DataFrame, table: StarTable, dimensions: Tables
) -> DataFrame:
    """Add `failed_key`: the name of the first foreign key missing from its dimension, or null."""
    flag_cols = {field.name: f"_known_{field.name}" for field in table.foreign_keys}
    for field in table.foreign_keys:
        df = flag_existing_keys(
            df, field.name, dimensions[field.parent.name], flag_cols[field.name]
        )
    failed_key = first_matching_label(
        {name: ~F.col(flag) for name, flag in flag_cols.items()}
    )
    return df.withColumn(FAILED_KEY, failed_key).drop(*flag_cols.values())


def filter_valid_keys(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed `check_foreign_keys`."""
    return checked_df.filter(~all_not_null(FAILED_KEY)).drop(FAILED_KEY)


def summarize_key_checks(checked_df: DataFrame, fact: StarTable) -> DataFrame:
    """Count the rows reaching each foreign key check, the rows dropped and the missing ids."""
    failed_key = F.col(FAILED_KEY)
    keys = [field.name for field in fact.foreign_keys]
    missing_id = F.coalesce(
        *(F.when(failed_key == key, F.col(key).cast("string")) for key in keys)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def build_summary_row(index: int) -> dict[str, object]:
        return {
            "fact_name": fact.name,
            "key_name": keys[index],
            "checked": count_rows_where(~is_true(failed_key.isin(keys[:index]))),
            "dropped": count_rows_where(failed_key == keys[index]),
            "missing_ids": F.count_if(failed_key == keys[index]),
        }

    return (
        checked_df.groupBy(failed_key, missing_id)
        .count()
        .agg(inline_rows(map(build_summary_row, range(len(keys)))))
    )


def round_measure(measure: Field) -> Column:
    """Round a measure to an integer using half-even rounding."""
    return F.rint(measure.name).cast("long")


def round_and_cap(measure: Field, fact: StarTable) -> Column:
    """Round a measure, then cap it at the warehouse column's maximum. No lower bound is applied.

    Negative integer overflow fails the job regardless of ANSI mode, and the error names the row.
    """
    capped = F.least(round_measure(measure), F.lit(measure.cap))
    row_key = F.concat_ws(
        ", ", *(F.col(name).cast("string") for name in fact.key_names)
    )
    error_message = F.format_string(
        f"{measure.name} of %s is %d, which no integer holds", row_key, capped
    )
    return F.coalesce(capped.try_cast(measure.kind), F.raise_error(error_message))


def round_and_cap_measures(df: DataFrame, fact: StarTable) -> DataFrame:
    """Apply `round_and_cap` to each of the fact's measures."""
    return df.withColumns(
        {measure.name: round_and_cap(measure, fact) for measure in fact.measures}
    )


def build_utilization_fact(tables: Tables) -> DataFrame:
    """Build the daily utilization fact from the flights, maintenance and logbook tables.

    The fact is sparse: idle days have no row. Aircraft found only in maintenance are excluded.
    """
    tables = with_activity_summary(tables)
    dimension_ids = get_dimension_ids(tables)
    # Materialize the aircraft ids. Otherwise Spark estimates one row per aircraft-day, and shuffles
    # and sorts the whole fact to join a table that it could broadcast.
    aircraft_df = materialize(
        dimension_ids[AIRCRAFT.name].select(F.col("id").alias("aircraftid"))
    )
    calendar_df = dimension_ids[DAYS.name].select(F.col("id").alias("timeid"))
    # Each aircraft has at most one row per calendar day, so this join needs no skew handling.
    daily_df = build_unrounded_fact(UTILIZATION, tables).join(aircraft_df, "aircraftid")
    return round_and_cap_measures(
        lookup_join(daily_df, calendar_df, ["timeid"], "inner"), UTILIZATION
    )


def build_reporting_fact(logbook: DataFrame) -> DataFrame:
    """Build the monthly logbook fact. All its keys exist in dimensions from the same logbook."""
    return round_and_cap_measures(count_monthly_reports(logbook), REPORTING)


def summarize_overflows(uncapped_df: DataFrame, fact: StarTable) -> DataFrame:
    """Return the number of rows exceeding the cap and the maximum value for each measure."""

    def build_summary_row(measure: Field) -> dict[str, object]:
        # Hours are compared after rounding; delay minutes overflow by any fraction above the cap.
        value = (
            round_measure(measure)
            if measure.name == "flighthours"
            else F.col(measure.name)
        )
        return {
            "fact_name": fact.name,
            "measure_name": measure.name,
            "cap": measure.cap,
            "rows_over": F.count_if(value > measure.cap),
            "max_value": F.max(value).cast("double"),
        }

    return uncapped_df.agg(inline_rows(map(build_summary_row, fact.measures)))
