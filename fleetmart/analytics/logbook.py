"""Analytics on the defect reports filed by pilots and maintenance staff."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.analytics.utilization import aggregate_monthly_utilization
from fleetmart.functions.logic import all_not_null, safe_ratio
from fleetmart.functions.times import month_key
from fleetmart.operators.dedup import first_per_id
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.rows import inline_rows, sum_columns, union_all
from fleetmart.records import REPORTER_ROLES
from fleetmart.star.dimensions import with_aircraft_type


def compute_report_rates(
    utilization: DataFrame, reporting: DataFrame, people: DataFrame
) -> DataFrame:
    """Compute reports per 1,000 flight hours and per 100 cycles for each aircraft and month.

    A report counts as a pilot or maintenance report only if that is the reporter's only role.
    """
    roles = people.groupBy(F.col("id").alias("personid")).agg(
        F.when(F.min("role") == F.max("role"), F.min("role")).alias("role")
    )

    def count_for_role(role: str) -> Column:
        return F.when(F.col("role") == role, F.col("counter"))

    group_keys = ["aircraftid", "monthid"]
    reports = lookup_join(reporting, roles, ["personid"]).select(
        *group_keys,
        F.col("counter").alias("reports"),
        count_for_role("P").alias("pilot_reports"),
        count_for_role("M").alias("maintenance_reports"),
    )
    usage = aggregate_monthly_utilization(utilization).select(
        *group_keys, "flighthours", "flightcycles"
    )
    combined = union_all([usage, reports])
    return (
        combined.fillna(0)
        .groupBy(*group_keys)
        .agg(*sum_columns(name for name in combined.columns if name not in group_keys))
        .withColumns(
            {
                "reports_per_1000_hours": safe_ratio(
                    F.col("reports"), F.col("flighthours"), per=1000
                ),
                "reports_per_100_cycles": safe_ratio(
                    F.col("reports"), F.col("flightcycles"), per=100
                ),
            }
        )
    )


def maintenance_reports(
    reporting: DataFrame, people: DataFrame, fleet: DataFrame
) -> DataFrame:
    """Count maintenance staff reports by home airport and aircraft type, with each airport's share.

    Staff listed at multiple airports are assigned to the airport that sorts first.
    """
    staff = (
        people.filter(F.col("role") == "M")
        .groupBy(F.col("id").alias("personid"))
        .agg(F.min("airport").alias("airport"))
    )
    model_window = Window.partitionBy("manufacturer", "model")
    return (
        with_aircraft_type(lookup_join(reporting, staff, ["personid"], "inner"), fleet)
        .groupBy("airport", "manufacturer", "model")
        .agg(
            F.sum("counter").alias("reports"),
            F.count_distinct("personid").alias("reporters"),
            F.count_distinct("aircraftid").alias("aircraft"),
        )
        .withColumn(
            "model_share", F.col("reports") / F.sum("reports").over(model_window)
        )
    )


def get_top_reporters(logbook: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` reporters by report count per month and class, breaking ties by lowest id.

    Spark pushes the limit on `place` down to each task before shuffling a month's candidates.
    """
    rank_window = Window.partitionBy("monthid", "reporteurclass").orderBy(
        F.desc("reports"), "personid"
    )
    return (
        logbook.filter(all_not_null("reporteurid", "reportingdate"))
        .filter(F.col("reporteurclass").isin(*REPORTER_ROLES))
        .groupBy(
            month_key("reportingdate").alias("monthid"),
            "reporteurclass",
            F.col("reporteurid").alias("personid"),
        )
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("aircraftregistration").alias("aircraft"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("monthid", "reporteurclass", "place", "personid", "reports", "aircraft")
    )


def extract_defects(logbook: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return one row per reported defect with its aircraft, open date and close date, if any.

    A defect closes when its work order is executed, but never before its reporting date.
    """
    reports = first_per_id(
        logbook, "workorderid", "aircraftregistration", "reportingdate"
    )
    executions = first_per_id(work_orders, "workorderid", "executiondate")
    close_date = F.when(
        all_not_null("executiondate"), F.greatest("executiondate", "reportingdate")
    )
    return (
        reports.filter(all_not_null("aircraftregistration", "reportingdate"))
        .join(executions, "workorderid", "left")
        .select(
            F.col("aircraftregistration").alias("aircraftid"),
            F.col("reportingdate").alias("opened_on"),
            close_date.alias("closed_on"),
        )
    )


def compute_defect_backlog(logbook: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Count defects opened, closed and still open per aircraft, for each month with a change."""
    changes = inline_rows(
        [
            {"monthid": month_key("opened_on"), "opened": 1, "closed": 0},
            {"monthid": month_key("closed_on"), "opened": 0, "closed": 1},
        ]
    )
    running_window = Window.partitionBy("aircraftid").orderBy("monthid")
    return (
        extract_defects(logbook, work_orders)
        .select("aircraftid", changes)
        .filter(all_not_null("monthid"))
        .groupBy("aircraftid", "monthid")
        .agg(*sum_columns(["opened", "closed"]))
        .withColumn(
            "open_at_end", F.sum(F.col("opened") - F.col("closed")).over(running_window)
        )
    )
