"""Control totals for verifying the output of each pipeline stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.logic import all_not_null
from fleetmart.functions.times import month_key
from fleetmart.operators.rows import inline_rows, sum_columns, union_all
from fleetmart.plans.warehouses import Warehouse, read_warehouse
from fleetmart.records import Tables
from fleetmart.sources.zones import Staging
from fleetmart.star.constraints import LOADED, OUTCOME
from fleetmart.star.model import (
    DAYS,
    LOAD_ORDER,
    MONTHS,
    REPORTING,
    UTILIZATION,
    StarTable,
)


def count_nulls(tables: Tables) -> DataFrame:
    """Return the row count and null count for every column of every table."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        rows = (
            {
                "table_name": name,
                "column_name": column,
                "row_count": F.count("*"),
                "null_count": F.count_if(~all_not_null(column)),
            }
            for column in df.columns
        )
        return df.agg(inline_rows(rows))

    return union_all(summarize_table(name, df) for name, df in tables.items())


def compute_star_totals(tables: Tables) -> DataFrame:
    """Return the row count and the sum of each measure for every star schema table."""

    def summarize_table(table: StarTable) -> DataFrame:
        totals = {"rows": F.count("*")}
        totals |= {
            name: F.coalesce(F.sum(name), F.lit(0)) for name in table.measure_names
        }
        rows = (
            {"table_name": table.name, "metric": m, "total": t}
            for m, t in totals.items()
        )
        return tables[table.name].agg(inline_rows(rows))

    return union_all(map(summarize_table, LOAD_ORDER))


def build_warehouse_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each warehouse table's load order, stored column names and row count."""

    def summarize_table(position: int, table: StarTable) -> DataFrame:
        df = warehouse.read(table)
        return df.agg(
            F.lit(table.warehouse_name).alias("table_name"),
            F.lit(position).alias("load_order"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
        )

    return union_all(summarize_table(i, table) for i, table in enumerate(LOAD_ORDER, 1))


def count_table_rows(tables: Tables, count_col: str) -> DataFrame:
    """Return each table's row count, keyed by its warehouse table name."""
    return union_all(
        df.agg(F.lit(name.upper()).alias("table_name"), F.count("*").alias(count_col))
        for name, df in tables.items()
    )


def combine_row_counts(*counts: DataFrame) -> DataFrame:
    """Combine `count_table_rows` results into one DataFrame with a column per count."""
    unioned = union_all(counts)
    return unioned.groupBy("table_name").agg(*sum_columns(unioned.columns[1:]))


def count_load_outcomes(warehouse: Warehouse, staging: Staging) -> DataFrame:
    """Count each table's loaded rows, and its quarantined rows by rejection reason."""
    loaded = read_warehouse(warehouse)

    def get_outcomes(table: StarTable) -> DataFrame:
        rejected = staging.quarantine.read(
            table.name, table.schema.add(OUTCOME, "string")
        )
        outcomes = rejected.select(OUTCOME).union(
            loaded[table.name].select(F.lit(LOADED))
        )
        return outcomes.select(F.lit(table.name).alias("table_name"), OUTCOME)

    outcomes = union_all(map(get_outcomes, LOAD_ORDER))
    return outcomes.groupBy("table_name", OUTCOME).agg(F.count("*").alias("row_count"))


def build_monthly_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row per warehouse month, with its day count and totals from both fact tables."""
    tables = read_warehouse(warehouse, (MONTHS, DAYS, UTILIZATION, REPORTING))
    calendar = (
        tables[DAYS.name].groupBy("monthid").agg(F.count("*").alias("calendar_days"))
    )
    utilization = (
        tables[UTILIZATION.name]
        .groupBy(month_key("timeid").alias("monthid"))
        .agg(
            F.count("*").alias("aircraft_days"), *sum_columns(UTILIZATION.measure_names)
        )
    )
    reports = (
        tables[REPORTING.name]
        .groupBy("monthid")
        .agg(
            F.count_distinct("personid").alias("reporters"),
            F.sum("counter").alias("reports"),
        )
    )
    summary = tables[MONTHS.name].select(F.col("id").alias("monthid"), "y")
    for totals in (calendar, utilization, reports):
        summary = summary.join(totals, "monthid", "left")
    return summary.fillna(0)
