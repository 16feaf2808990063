"""Persisted fact tables that support late-arriving data, monthly backfills and reject replay."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions.logic import any_of, all_not_null
from fleetmart.operators.rows import no_rows
from fleetmart.records import Tables
from fleetmart.schemas import ACTIVITY_TABLES, SOURCE_SCHEMAS
from fleetmart.session import map_tables_concurrently
from fleetmart.sources import filesystem
from fleetmart.sources.batch_tables import BatchTable, KeyedTable
from fleetmart.sources.reject_files import FAILED_KEY
from fleetmart.sources.scratch import materialize, scratch_scope
from fleetmart.sources.zones import Staging, table_path
from fleetmart.star import dimensions, facts, measures
from fleetmart.star.model import AIRCRAFT, DAYS, REPORTING, UTILIZATION, StarTable
from fleetmart.star.staging import read_rejects

_MONTH_KEY = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


class IncrementalUtilization:
    """An incrementally updated utilization fact that matches a full rebuild after every merge.

    Rounded and capped measures are not additive, so each increment's exact daily totals, aircraft
    and calendar bounds are stored in state tables alongside the fact. A merge recomputes only the
    aircraft-days in the increment and those previously rejected; earlier source rows are never
    reread.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.fact = KeyedTable(
            spark, f"{folder}/fact", UTILIZATION.schema, UTILIZATION.key_names
        )
        empty_tables = {
            name: no_rows(spark, SOURCE_SCHEMAS[name]) for name in ACTIVITY_TABLES
        }
        empty_tables = measures.with_activity_summary(empty_tables, store=lambda df: df)
        self._ledgers = {
            name: BatchTable(spark, f"{folder}/{name}", df.schema)
            for name, df in self._summaries(empty_tables).items()
        }
        self._rejected = BatchTable(
            spark, f"{folder}/rejected", self._ledgers["totals"].schema()
        )

    def merge(self, tables: Tables, batch_id: int) -> None:
        """Merge an increment of flight, maintenance and logbook rows.

        Batch IDs must be consecutive, starting at 0. Reapplying a batch is a no-op.
        """
        next_batch_id = self.fact.last_batch() + 1
        if batch_id < next_batch_id:
            return
        if batch_id > next_batch_id:
            raise ValueError(
                f"Increment {next_batch_id} must be applied before increment {batch_id}."
            )
        with scratch_scope(self._spark):
            self._enter(measures.with_activity_summary(tables), batch_id)
            dim_tables = {
                AIRCRAFT.name: self._ledgers["aircraft"].read(),
                DAYS.name: dimensions.build_day_dimension(
                    self._ledgers["bounds"].read()
                ),
            }
            checked_df = materialize(
                facts.check_foreign_keys(
                    self._affected(batch_id), UTILIZATION, dim_tables
                )
            )
            self._rejected.append(
                checked_df.filter(all_not_null(FAILED_KEY)).drop(FAILED_KEY), batch_id
            )
            measures_df = measures.totals_to_measures(
                facts.filter_valid_keys(checked_df)
            )
            self.fact.upsert(
                facts.round_and_cap_measures(measures_df, UTILIZATION), batch_id
            )

    def rejected(self) -> DataFrame:
        """Return exact totals for aircraft-days whose aircraft or day is not yet in a dimension."""
        return self._rejected.read_batch(self.fact.last_batch())

    def _enter(self, tables: Tables, batch_id: int) -> None:
        summaries = dict(self._summaries(tables))
        # Append only new aircraft so the state table is bounded by the fleet size.
        summaries["aircraft"] = summaries["aircraft"].subtract(
            self._ledgers["aircraft"].read()
        )
        map_tables_concurrently(
            self._spark,
            summaries,
            lambda name: self._ledgers[name].append(summaries[name], batch_id),
        )

    def _affected(self, batch_id: int) -> DataFrame:
        """Return full totals for the batch's aircraft-days and for previously rejected ones."""
        keys = UTILIZATION.key_names
        totals_table = self._ledgers["totals"]
        batch_keys_df = totals_table.read_batch(batch_id).select(*keys)
        # Filter on the batch's first day as a literal so predicate pushdown skips older history.
        first_day = batch_keys_df.agg(F.min("timeid").cast("string")).first()[0]
        recent_df = totals_table.read().filter(
            F.col("timeid") >= F.lit(first_day).cast("date")
        )
        updated_df = measures.merge_daily_totals(
            recent_df.join(batch_keys_df, keys, "left_semi")
        )
        return updated_df.unionByName(
            self.rejected().join(batch_keys_df, keys, "left_anti")
        )

    @staticmethod
    def _summaries(tables: Tables) -> Tables:
        totals_df = measures.compute_daily_totals(tables).filter(
            all_not_null(*UTILIZATION.key_names)
        )
        return {
            "totals": totals_df.sortWithinPartitions(UTILIZATION.time_key),
            "aircraft": dimensions.get_observed_aircraft(tables),
            "bounds": dimensions.compute_calendar_bounds(tables),
        }


class MonthlyLogbookFact:
    """The logbook fact, partitioned by month so that individual months can be backfilled.

    The `rebuilt` column distinguishes backfilled rows from those of the initial load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.path = table_path(folder, REPORTING.name)

    def build(self, logbook: DataFrame) -> None:
        """Overwrite the entire fact table."""
        self._write(
            facts.build_reporting_fact(logbook).withColumn("rebuilt", F.lit(False)),
            "static",
        )

    def backfill(self, logbook: DataFrame, months: Iterable[str]) -> None:
        """Overwrite the given `yyyy-MM` partitions, leaving all other partitions untouched."""
        months = set(months)
        invalid_months = sorted(
            month for month in months if not _MONTH_KEY.fullmatch(month)
        )
        if invalid_months:
            raise ValueError(
                f"Months must be given as yyyy-MM, unlike {invalid_months}."
            )
        month_starts = [F.lit(f"{month}-01").cast("date") for month in sorted(months)]
        report_date = F.col("reportingdate")
        reports_df = logbook.filter(
            any_of(
                report_date.between(start, F.last_day(start)) for start in month_starts
            )
        )
        with scratch_scope(self._spark):
            backfill_df = materialize(
                facts.build_reporting_fact(reports_df).withColumn(
                    "rebuilt", F.lit(True)
                )
            )
            self._write(backfill_df, "dynamic")
            # Dynamic partition overwrite skips months that are now empty, so clear them explicitly.
            written_months = {
                row.monthid
                for row in backfill_df.select("monthid").distinct().collect()
            }
            for month in months - written_months:
                empty_df = no_rows(self._spark, backfill_df.drop("monthid").schema)
                empty_df.write.parquet(f"{self.path}/monthid={month}", "overwrite")

    def read(self) -> DataFrame:
        """Read the fact table."""
        schema = REPORTING.schema.add("rebuilt", "boolean")
        return self._spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, "overwrite", partitionBy="monthid")


def replay_rejects(fact: StarTable, dim_tables: Tables, staging: Staging) -> DataFrame:
    """Revalidate rejects against updated dimensions and move valid rows into the staged fact.

    Returns every reject, rounded and capped, with its `first_failed_key` and current `failed_key`.
    Validation results are persisted before the reject files are rewritten, so the next call can
    resume an interrupted replay. Rows already in the fact are not inserted again.
    """
    spark = staging.spark
    folder = f"{staging.reports.folder}/{fact.name}_replays"
    replay_id = len(filesystem.list_names(spark, f"{folder}/finished"))
    results_table = BatchTable(spark, f"{folder}/verdicts")
    if not results_table.has(replay_id):
        rejects_df = read_rejects(fact, staging).withColumnRenamed(
            FAILED_KEY, "first_failed_key"
        )
        results_table.append(
            facts.check_foreign_keys(rejects_df, fact, dim_tables), replay_id
        )
    results_df = results_table.read_batch(replay_id)
    checked_df = results_df.drop("first_failed_key")

    recovered_df = facts.round_and_cap_measures(
        facts.filter_valid_keys(checked_df), fact
    )
    staged_df = staging.transformed.read(fact.name, fact.schema)
    existing_df = staged_df.join(recovered_df, fact.key_names, "left_semi")
    staging.transformed.append(
        fact.name, recovered_df.join(existing_df, fact.key_names, "left_anti")
    )
    staging.rejects.write(fact.name, fact.key_names, checked_df)
    filesystem.touch(spark, f"{folder}/finished/{replay_id}")
    return facts.round_and_cap_measures(results_df, fact).select(
        *fact.key_names, "first_failed_key", FAILED_KEY, *fact.measure_names
    )
