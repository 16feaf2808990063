"""Data quality checks for the flights table: rule scores, ids, key conflicts and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.functions import flight_ids
from fleetmart.functions.logic import one_if, all_not_null
from fleetmart.functions.times import month_key
from fleetmart.operators.components import find_connected_components
from fleetmart.operators.joins import salted_join, with_group_totals
from fleetmart.operators.ordering import scan_in_order
from fleetmart.operators.rows import inline_rows, union_all
from fleetmart.quality.rulebook import (
    OVERLAP_RULE,
    UNIQUE_FLIGHT_RULE,
    flight_rules,
    overlaps_previous,
    previous_schedule_scan,
)
from fleetmart.schemas import METADATA_COLUMNS
from fleetmart.sources.scratch import materialize

# Natural key: records that match on these columns are the same flight, regardless of id.
_DEPARTURE_KEY = (
    "aircraftregistration",
    "scheduleddeparture",
    "departureairport",
    "arrivalairport",
)


def compute_monthly_rule_scores(flights: DataFrame) -> DataFrame:
    """Count violations per flight rule and month, evaluating each rule independently on all rows.

    Cross-row rules are counted without flagging individual rows: a month's unique-id violations
    are its row count minus the rows that are the first occurrence of their id.
    """
    rules = flight_rules()
    month = month_key("scheduleddeparture").alias("monthid")
    row_level_counts = [
        F.count_if(r.broken).alias(r.rule_id) for r in rules if not r.prepare
    ]
    first_occurrences = flights.groupBy("flightid").agg(
        F.min_by("scheduleddeparture", "src_seq").alias("scheduleddeparture")
    )
    counts = union_all(
        [
            flights.groupBy(month).agg(
                F.count("*").alias("checked"),
                F.count("*").alias(UNIQUE_FLIGHT_RULE),
                *row_level_counts
            ),
            first_occurrences.groupBy(month).agg(
                (-F.count("*")).alias(UNIQUE_FLIGHT_RULE)
            ),
            _count_overlaps(flights)
            .groupBy(month)
            .agg(F.sum("overlaps").alias(OVERLAP_RULE)),
        ]
    )
    score_rows = (
        {
            "rule_id": rule.rule_id,
            "checked": F.sum("checked"),
            "violations": F.sum(rule.rule_id),
        }
        for rule in rules
    )
    scores = counts.groupBy("monthid").agg(inline_rows(score_rows))
    return scores.withColumn("violation_share", F.col("violations") / F.col("checked"))


def parse_flight_ids(flights: DataFrame) -> DataFrame:
    """Return each distinct flight id with its row count, format check and parsed components."""
    flight_id = F.col("flightid")
    return (
        flights.filter(all_not_null("flightid"))
        .groupBy("flightid")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "well_formed": flight_ids.is_well_formed(flight_id),
                "id_date": flight_ids.id_date(flight_id),
                "origin": flight_ids.extract_origin(flight_id),
                "destination": flight_ids.extract_destination(flight_id),
            }
        )
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return row, record and version counts and conflicting columns per duplicate non-null key.

    Duplicate keys are first identified from two columns, so only their rows are compared in full.
    """

    def name_if_conflicting(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(partly_null | (F.min(name) != F.max(name)), name)

    value_columns = sorted(set(df.columns) - {key, *METADATA_COLUMNS})
    versions = (
        with_group_totals(df, [key], min_rows=2)
        .groupBy(key, *value_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("src_seq").alias("records"),
        )
    )
    return versions.groupBy(key).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("records").alias("records"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *map(name_if_conflicting, value_columns)).alias(
            "differing_columns"
        ),
    )


def find_duplicate_clusters(flights: DataFrame) -> DataFrame:
    """Return the records that describe the same flight as another record, with their cluster.

    Records match on flight id or departure key, and matching is transitive: a flight that was
    rescheduled and then renumbered forms one cluster, identified by its minimum `src_seq`. To avoid
    generating record pairs, each match group is a single graph node (its minimum `src_seq`), and
    only a record that belongs to two groups adds an edge.
    """
    match_specs = [
        (flights.filter(F.col("flightid") != ""), ["flightid"]),
        (flights, _DEPARTURE_KEY),
    ]
    memberships = union_all(
        with_group_totals(df, keys, min_rows=2, least=F.min("src_seq"))
        for df, keys in match_specs
    )
    records = materialize(
        memberships.groupBy("src_seq", "flightid").agg(
            F.max("least").alias("node"), F.min("least").alias("parent")
        )
    )
    roots = find_connected_components(
        records.select("node", "parent").filter(F.col("node") > F.col("parent"))
    )
    members = salted_join(records.drop("parent"), roots, ["node"]).select(
        "src_seq", "flightid", F.coalesce("parent", "node").alias("cluster_id")
    )
    return with_group_totals(materialize(members), ["cluster_id"], min_rows=2).select(
        *members.columns, F.col("group_rows").alias("cluster_size")
    )


def suggest_flight_ids(interruptions: DataFrame, flights: DataFrame) -> DataFrame:
    """For each unmatched interruption id, count the flight ids within one edit and pick the best.

    Candidates are ranked by edit distance after normalizing spaces and case, then by id.
    """
    known_ids = flights.select("flightid").distinct()
    unmatched_ids = (
        interruptions.filter(all_not_null("flightid"))
        .select("flightid")
        .distinct()
        .join(known_ids, "flightid", "left_anti")
        .withColumn("tidied", flight_ids.tidied(F.col("flightid")))
    )
    id_variants = unmatched_ids.withColumn(
        "guess", F.explode_outer(flight_ids.ids_within_one_edit(F.col("tidied")))
    )
    id_lookup = known_ids.select(
        F.col("flightid").alias("guess"), F.lit(True).alias("real")
    )
    edit_distance = one_if(F.col("guess") != F.col("tidied")).alias("edits")
    candidate = F.when(
        F.col("real"), F.struct(edit_distance, F.col("guess").alias("suggestion"))
    )
    # Few distinct ids produce the same variant, so the join key is not skewed and a plain join is
    # safe. It reuses the shuffle of the flight ids from the anti join above.
    return (
        id_variants.join(id_lookup, "guess", "left")
        .groupBy("flightid")
        .agg(F.count("real").alias("candidates"), F.min(candidate).alias("best"))
        .select("flightid", "candidates", "best.suggestion", "best.edits")
    )


def _count_overlaps(flights: DataFrame) -> DataFrame:
    """Count each record's rows that overlap the previous row. Duplicates follow their original."""
    schedule_columns = ["scheduleddeparture", "scheduledarrival"]
    records = flights.groupBy(
        "aircraftregistration", *schedule_columns, "src_seq"
    ).count()
    ordered = scan_in_order(
        records,
        ["aircraftregistration"],
        ["scheduleddeparture", "src_seq"],
        previous=previous_schedule_scan(),
    )
    duplicate_overlaps = (F.col("count") - 1) * one_if(
        overlaps_previous(F.struct(*schedule_columns))
    )
    return ordered.withColumn(
        "overlaps", one_if(overlaps_previous()) + duplicate_overlaps
    )
