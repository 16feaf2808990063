"""Persisted lookup tables, updated incrementally from delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmart.functions.logic import is_true, all_not_null
from fleetmart.operators.dedup import last_per_key
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.ordering import min_after, previous_row, scan_in_order
from fleetmart.operators.rows import no_rows, union_all
from fleetmart.sources.batch_tables import KeyedTable
from fleetmart.sources.deliveries import (
    AIRCRAFT_FORMAT,
    PERSONNEL_FORMAT,
    delivered_records,
)
from fleetmart.sources.scratch import scratch_scope
from fleetmart.star.dimensions import UNKNOWN

# For a given key, the record that sorts last by these columns is the latest.
_DELIVERY_SORT_COLUMNS = ["deliveredat", "filename", "record_no"]
_DELIVERY_SCHEMA = "deliveredat timestamp_ntz, filename string, record_no int"

_AIRCRAFT_TYPE_COLUMNS = ["model", "manufacturer"]


class PersonnelLookup:
    """Each person's most recently delivered home airport (SCD Type 1). Rows are never deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        personnel_ddl = "reporteurid string, airport string"
        self._schema = StructType.fromDDL(f"{personnel_ddl}, {_DELIVERY_SCHEMA}")
        self._table = KeyedTable(
            spark, folder, self._schema, ["reporteurid"], _DELIVERY_SORT_COLUMNS
        )

    def start(self, personnel_lookup: DataFrame) -> None:
        """Run the initial load, taking the minimum airport for anyone listed at several."""
        valid_df = personnel_lookup.filter(all_not_null("reporteurid"))
        deduped_df = valid_df.groupBy("reporteurid").agg(
            F.min("airport").alias("airport")
        )
        self._table.upsert(
            union_all([no_rows(deduped_df.sparkSession, self._schema), deduped_df]), 0
        )

    def apply(self, files: DataFrame) -> None:
        """Upsert records from delivered files. An older delivery never overwrites a newer one."""
        records_df = (
            delivered_records(files, PERSONNEL_FORMAT)
            .filter(all_not_null("lookup_key", "airport"))
            .select(
                F.col("lookup_key").alias("reporteurid"),
                "airport",
                *_DELIVERY_SORT_COLUMNS,
            )
        )
        latest_df = last_per_key(
            records_df, ["reporteurid"], F.struct(*_DELIVERY_SORT_COLUMNS)
        )
        self._table.upsert(latest_df, max(self._table.last_batch(), 0) + 1)

    def read(self, at_start: bool = False) -> DataFrame:
        """Return each person's current airport, or the initial load if `at_start` is set."""
        return self._table.read(through=0 if at_start else None).select(
            "reporteurid", "airport"
        )


class AircraftHistory:
    """The history of each aircraft's model and manufacturer, with validity periods (SCD Type 2).

    All delivered listings are retained alongside the history, because an out-of-order delivery
    can split a version in two or move its start earlier.
    """

    def __init__(self, spark: SparkSession, folder: str):
        aircraft_ddl = "id string, model string, manufacturer string"
        validity_ddl = "valid_from timestamp_ntz, valid_to timestamp_ntz"
        self._listings = KeyedTable(
            spark,
            f"{folder}/listings",
            StructType.fromDDL(f"{aircraft_ddl}, {_DELIVERY_SCHEMA}"),
            keys=["id", "deliveredat"],
            version=_DELIVERY_SORT_COLUMNS,
        )
        self._versions = KeyedTable(
            spark,
            f"{folder}/versions",
            StructType.fromDDL(f"{aircraft_ddl}, {validity_ddl}, withdrawn boolean"),
            keys=["id", "valid_from"],
        )

    def apply(self, files: DataFrame) -> None:
        """Merge delivered files, closing superseded versions and inserting new ones."""
        records_df = (
            delivered_records(files, AIRCRAFT_FORMAT)
            .filter(all_not_null("lookup_key"))
            .fillna(UNKNOWN, _AIRCRAFT_TYPE_COLUMNS)
            .select(
                F.col("lookup_key").alias("id"),
                *_AIRCRAFT_TYPE_COLUMNS,
                *_DELIVERY_SORT_COLUMNS,
            )
        )
        batch_id = self._listings.last_batch() + 1
        latest_df = last_per_key(
            records_df, self._listings.keys, F.struct(*_DELIVERY_SORT_COLUMNS)
        )
        self._listings.upsert(latest_df, batch_id)
        # This includes listings from an earlier call that failed before writing its versions.
        changed_ids_df = (
            self._listings.changes(after=self._versions.last_batch())
            .select("id")
            .distinct()
        )
        with scratch_scope(files.sparkSession):
            desired_df = _build_versions(
                lookup_join(self._listings.read(), changed_ids_df, ["id"], "left_semi")
            )
            existing_df = lookup_join(
                self._standing(), changed_ids_df, ["id"], "left_semi"
            )
            self._versions.upsert(_diff_versions(existing_df, desired_df), batch_id)

    def read(self) -> DataFrame:
        """Return one row per version. The current version has a null `valid_to`."""
        return self._standing().select(
            "id",
            "valid_from",
            "valid_to",
            *_AIRCRAFT_TYPE_COLUMNS,
            (~all_not_null("valid_to")).alias("is_current"),
        )

    def _standing(self) -> DataFrame:
        return self._versions.read().filter(~F.col("withdrawn")).drop("withdrawn")


def _build_versions(listings: DataFrame) -> DataFrame:
    """Build a version for each aircraft's first listing and for every later change of type."""
    version_starts_df = (
        scan_in_order(
            listings,
            ["id"],
            ["deliveredat"],
            previous=previous_row(*_AIRCRAFT_TYPE_COLUMNS),
        )
        .filter(~is_true(F.col("previous") == F.struct(*_AIRCRAFT_TYPE_COLUMNS)))
        .select("id", *_AIRCRAFT_TYPE_COLUMNS, F.col("deliveredat").alias("valid_from"))
    )
    return scan_in_order(
        version_starts_df, ["id"], ["valid_from"], valid_to=min_after("valid_from")
    )


def _diff_versions(existing_df: DataFrame, desired_df: DataFrame) -> DataFrame:
    """Return new and changed versions, plus `withdrawn` tombstones for obsolete ones."""
    keys = ["id", "valid_from"]
    attributes = F.struct(*_AIRCRAFT_TYPE_COLUMNS, "valid_to")
    return (
        existing_df.select(*keys, attributes.alias("held"))
        .join(desired_df.select(*keys, attributes.alias("wanted")), keys, "full")
        .filter(~is_true(F.col("held") == F.col("wanted")))
        .select(*keys, "wanted.*", (~all_not_null("wanted")).alias("withdrawn"))
    )
