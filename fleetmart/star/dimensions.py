"""The aircraft, people, day and month dimensions.

Dimensions mirror the source data: a duplicate lookup key or a person in two classes produces a
duplicate id. `constraints` reports these rows and excludes them from a strict warehouse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.logic import first_matching_label, all_not_null
from fleetmart.functions.times import day_ceiling, day_of, month_key
from fleetmart.operators.joins import lookup_join, salted_join
from fleetmart.operators.rows import union_all
from fleetmart.records import REPORTER_ROLES, Tables
from fleetmart.schemas import AIRCRAFT_LOOKUP, LOGBOOK, PERSONNEL_LOOKUP
from fleetmart.star.measures import build_activity
from fleetmart.star.model import AIRCRAFT, DAYS, MONTHS, PEOPLE

UNKNOWN = "UNK"


def get_observed_aircraft(tables: Tables) -> DataFrame:
    """Return the distinct registrations in flights or the logbook. Maintenance is ignored."""
    return _aircraft_references(tables).select("id").distinct()


def listed_aircraft(aircraft_lookup: DataFrame) -> DataFrame:
    """Rename the aircraft lookup columns to match the dimension."""
    return aircraft_lookup.select(
        F.col("aircraft_reg_code").alias("id"),
        F.col("aircraft_model").alias("model"),
        "manufacturer",
    )


def aircraft(tables: Tables, fill_value: str | None = UNKNOWN) -> DataFrame:
    """Return observed aircraft with model and manufacturer, using `fill_value` where missing."""
    enriched_df = _enrich_from_lookup(
        get_observed_aircraft(tables), listed_aircraft(tables[AIRCRAFT_LOOKUP])
    )
    return (
        enriched_df
        if fill_value is None
        else enriched_df.fillna(fill_value, ["model", "manufacturer"])
    )


def get_reporter_roles(logbook: DataFrame) -> DataFrame:
    """Return one row per distinct reporter and class, with the class mapped to a role."""
    role = first_matching_label(
        {r: F.col("reporteurclass") == c for c, r in REPORTER_ROLES.items()}
    )
    reporter_classes_df = logbook.select("reporteurid", "reporteurclass").distinct()
    return reporter_classes_df.select(
        F.col("reporteurid").alias("id"), role.alias("role")
    )


def normalize_personnel_lookup(personnel_lookup: DataFrame) -> DataFrame:
    """Rename the personnel lookup columns to match the dimension."""
    return personnel_lookup.select(F.col("reporteurid").alias("id"), "airport")


def build_people_dimension(
    logbook: DataFrame, personnel_lookup: DataFrame
) -> DataFrame:
    """Return every reporter with their role and home airport, using 'UNK' for missing airports."""
    enriched_df = _enrich_from_lookup(
        get_reporter_roles(logbook), normalize_personnel_lookup(personnel_lookup)
    )
    return enriched_df.fillna(UNKNOWN, ["airport"]).select("id", "airport", "role")


def compute_calendar_bounds(tables: Tables) -> DataFrame:
    """Return one row with the earliest start date and the latest end, rounded up to midnight."""
    return build_activity(tables).agg(
        day_of(F.min("start")).alias("first_day"),
        day_ceiling(F.max("end")).alias("last_day"),
    )


def days(tables: Tables) -> DataFrame:
    """Return each day in the calendar bounds with its month, or no rows if the range is empty."""
    return build_day_dimension(compute_calendar_bounds(tables))


def build_day_dimension(bounds_df: DataFrame) -> DataFrame:
    """Build the day dimension spanning one or more rows from `compute_calendar_bounds`."""
    offsets = F.sequence(F.lit(0), F.datediff("last_day", "first_day"))
    return (
        bounds_df.agg(
            F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
        )
        .filter(F.col("first_day") <= F.col("last_day"))
        .select("first_day", F.explode(offsets).alias("offset"))
        .select(F.date_add("first_day", "offset").alias("id"))
        .withColumn("monthid", month_key("id"))
    )


def months(day_dimension: DataFrame) -> DataFrame:
    """Return the distinct months of the day dimension, with their year."""
    return day_dimension.select(
        F.col("monthid").alias("id"), F.year("id").alias("y")
    ).distinct()


def get_dimension_ids(tables: Tables) -> Tables:
    """Return each dimension's `id` values, keyed by dimension name. Lookup tables are not used."""
    calendar_df = days(tables)
    return {
        AIRCRAFT.name: get_observed_aircraft(tables),
        MONTHS.name: months(calendar_df),
        DAYS.name: calendar_df,
        PEOPLE.name: _reporter_ids(tables[LOGBOOK]),
    }


def lookup_misses(tables: Tables) -> DataFrame:
    """Return the aircraft with no manufacturer and the reporters with no airport.

    `reason` distinguishes an id missing from the lookup from one with a null attribute, and
    `source_rows` counts the affected rows.
    """

    def find_misses(
        lookup_name: str, ids_df: DataFrame, lookup_df: DataFrame, attribute: str
    ) -> DataFrame:
        counts_df = ids_df.groupBy("id").agg(F.sum("mentions").alias("source_rows"))
        completeness_df = lookup_df.groupBy("id").agg(
            F.bool_and(all_not_null(attribute)).alias("complete")
        )
        reason = first_matching_label(
            {"absent": ~all_not_null("complete"), "null_attribute": ~F.col("complete")}
        )
        return (
            counts_df.join(completeness_df, "id", "left")
            .select(
                F.lit(lookup_name).alias("lookup_name"),
                "id",
                reason.alias("reason"),
                "source_rows",
            )
            .filter(all_not_null("reason"))
        )

    reporters_df = _reporter_ids(tables[LOGBOOK]).withColumn("mentions", F.lit(1))
    aircraft_lookup = listed_aircraft(tables[AIRCRAFT_LOOKUP])
    personnel_lookup = normalize_personnel_lookup(tables[PERSONNEL_LOOKUP])
    return find_misses(
        "aircraft", _aircraft_references(tables), aircraft_lookup, "manufacturer"
    ).unionByName(find_misses("personnel", reporters_df, personnel_lookup, "airport"))


def with_aircraft_type(df: DataFrame, aircraft_df: DataFrame) -> DataFrame:
    """Add `manufacturer` and `model` by `aircraftid`, from the dimension or `listed_aircraft`.

    An aircraft with several types gets the minimum (manufacturer, model) to avoid join fan-out.
    """
    types_df = (
        aircraft_df.fillna(UNKNOWN, ["manufacturer", "model"])
        .groupBy(F.col("id").alias("aircraftid"))
        .agg(F.min(F.struct("manufacturer", "model")).alias("least"))
        .select("aircraftid", "least.*")
    )
    return lookup_join(df, types_df, ["aircraftid"]).fillna(
        UNKNOWN, ["manufacturer", "model"]
    )


def _aircraft_references(tables: Tables) -> DataFrame:
    references_df = build_activity(tables).filter(F.col("mentions") > 0)
    return references_df.select(F.col("aircraftid").alias("id"), "mentions")


def _reporter_ids(logbook: DataFrame) -> DataFrame:
    return logbook.select(F.col("reporteurid").alias("id"))


def _enrich_from_lookup(members_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join on `id` via inner and anti joins, as a left join cannot split right-side skew."""
    matched_df = salted_join(lookup_df, members_df, ["id"], "inner")
    unmatched_df = members_df.join(lookup_df.select("id").distinct(), "id", "left_anti")
    return union_all([matched_df, unmatched_df])
