"""Reference DuckDB queries for the stage jobs' output, run over views of the source tables.

The queries share no code with the jobs and are not designed to scale. Tests compare their results.
"""

from collections.abc import Iterable

from fleetmart.quality import sql as quality
from fleetmart.star import sql as star

_MEASURES = (
    "scheduledoutofservice",
    "unscheduledoutofservice",
    "flighthours",
    "flightcycles",
    "delays",
    "delayedminutes",
    "cancellations",
)

# Warehouse tables in load order, each mapped to (query, key columns, non-key columns).
_TABLES = {
    "AircraftDimension": (star.AIRCRAFT_DIMENSION, "id", "model,manufacturer"),
    "Months": (star.MONTHS_DIMENSION, "id", "y"),
    "TemporalDimension": (star.TEMPORAL_DIMENSION, "id", "monthid"),
    "PeopleDimension": (star.PEOPLE_DIMENSION, "id", "airport,role"),
    "AircraftUtilization": (
        star.AIRCRAFT_UTILIZATION_FACT,
        "aircraftid,timeid",
        ",".join(_MEASURES),
    ),
    "LogBookReporting": (
        star.LOGBOOK_REPORTING_FACT,
        "aircraftid,monthid,personid",
        "counter",
    ),
}
_WITH_STAR = "WITH " + ", ".join(
    f"{name} AS ({query})" for name, (query, _, _) in _TABLES.items()
)


def _union_all_sql(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(statements)


EXTRACT_TO_STAGING = _union_all_sql(
    f"""
SELECT '{table}' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS({columns})) FROM {table})
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
"""
    for table, columns in {
        "flights": "*",
        "slots": "*",
        "maintenanceevents": "* EXCLUDE (airport, mel)",
        "technicallogbookorders": "*",
        "aircraft_lookup": "* EXCLUDE manufacturer_serial_number",
        "personnel_lookup": "*",
    }.items()
)

VALIDATE_STAGED_SOURCES = f"""
WITH rules AS (
    SELECT table_name, unnest(ids) AS rule_id, generate_subscripts(ids, 1) AS place, ids
    FROM (VALUES
        ('workpackages', ['BR1']), ('workorders', ['BR2']), ('attachments', ['BR4']),
        ('technicallogbookorders', ['BR5']),
        ('maintenanceevents', ['BR3', 'BR6', 'BR7', 'BR10a', 'BR10b', 'BR10c', 'BR10d']),
        ('operationinterruption', ['BR8', 'BR9a', 'BR9b']),
        ('flights', ['BR11', 'BR12', 'BR13', 'BR18a', 'BR18b', 'BR14', 'BR16', 'BR17'])
    ) t(table_name, ids)
), verdicts(table_name, failed_rule, repaired, n) AS (
    SELECT 'flights', failed_rule, FALSE, 1 FROM ({quality.VALIDATE_FLIGHTS})
    UNION ALL SELECT 'maintenanceevents', failed_rule, FALSE, 1
    FROM ({quality.VALIDATE_MAINTENANCE_EVENTS})
    UNION ALL SELECT 'technicallogbookorders', failed_rule, FALSE, 1
    FROM ({quality.VALIDATE_LOGBOOK})
    UNION ALL SELECT 'operationinterruption', failed_rule, date_check = 'repaired', 1
    FROM ({quality.VALIDATE_INTERRUPTIONS})
    UNION ALL SELECT 'workpackages', unnest([NULL, 'BR1']), FALSE, unnest([1, removed])
    FROM ({quality.UNIQUE_WORK_PACKAGES})
    UNION ALL SELECT 'workorders', unnest([NULL, 'BR2']), FALSE, unnest([1, removed])
    FROM ({quality.UNIQUE_WORK_ORDERS})
    UNION ALL SELECT 'attachments', unnest([NULL, 'BR4']), FALSE, unnest([1, removed])
    FROM ({quality.UNIQUE_ATTACHMENTS})
)
SELECT rule_id, table_name,
       coalesce(sum(n) FILTER (failed_rule IS NULL OR list_position(ids, failed_rule) >= place), 0)
           ::BIGINT AS checked,
       coalesce(sum(n) FILTER (failed_rule = rule_id OR (repaired AND rule_id = 'BR8')), 0)
           ::BIGINT AS violations,
       if(violations > 0, 'violated', 'passed') AS status
FROM rules LEFT JOIN verdicts USING (table_name) GROUP BY rule_id, table_name
"""

VALIDATE_WITH_MISSING_INPUTS = f"""
WITH maintenanceevents AS (
    SELECT * REPLACE ('A' AS mel, 'ANY' AS airport) FROM main.maintenanceevents
)
SELECT rule_id, table_name, if(skipped, NULL, checked) AS checked,
       if(skipped, NULL, violations) AS violations, if(skipped, 'skipped', status) AS status
FROM (
    SELECT *, rule_id IN ('BR1', 'BR2', 'BR4', 'BR6', 'BR7', 'BR8', 'BR9a', 'BR9b') AS skipped
    FROM ({VALIDATE_STAGED_SOURCES})
)
"""

TRANSFORM_STAR_SCHEMA = _WITH_STAR + _union_all_sql(
    [
        *(
            f"SELECT '{name}' AS table_name, 'rows' AS metric, count(*) AS total FROM {name}"
            for name in _TABLES
        ),
        *(
            f"SELECT '{name}', '{measure}', coalesce(sum({measure}), 0)::BIGINT FROM {name}"
            for name in ("AircraftUtilization", "LogBookReporting")
            for measure in _TABLES[name][2].split(",")
        ),
    ]
)

LOAD_WAREHOUSE = _WITH_STAR + _union_all_sql(f"""
SELECT upper('{name}') AS table_name, {load_order} AS load_order,
       upper('{key_cols},{value_cols}') AS column_names, count(*) AS row_count
FROM {name}
""" for load_order, (name, (_, key_cols, value_cols)) in enumerate(_TABLES.items(), 1))

REFRESH_WAREHOUSE = _union_all_sql(f"""(
WITH at_first AS ({star.SOURCES_BEFORE_CUTOFF} FROM ({query})), at_last AS ({query})
SELECT upper('{name}') AS table_name, (SELECT count(*) FROM at_first) AS rows_before,
       count(*) AS rows_after_first, count(*) AS rows_after_second,
       (SELECT count(*) FROM (FROM at_first EXCEPT FROM at_last)) AS stale_rows
FROM at_last
)""" for name, (query, _, _) in _TABLES.items())

ETL_RESUME_AFTER_STOP = _WITH_STAR + _union_all_sql(f"""
SELECT upper('{name}') AS table_name,
       if(table_name = 'LOGBOOKREPORTING', 0, count(*)) AS rows_at_stop, count(*) AS rows_at_end,
       count(DISTINCT row({key_cols})) AS distinct_keys
FROM {name}
""" for name, (_, key_cols, _) in _TABLES.items())

ETL_FULL_RUN = f"""
{_WITH_STAR}
SELECT m.id AS monthid, y, count(DISTINCT d.id) AS calendar_days,
       count(aircraftid) AS aircraft_days,
       {", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in _MEASURES)},
       (SELECT count(DISTINCT personid) FROM LogBookReporting WHERE monthid = m.id) AS reporters,
       (SELECT coalesce(sum(counter), 0)::BIGINT FROM LogBookReporting WHERE monthid = m.id)
           AS reports
FROM Months m JOIN TemporalDimension d ON d.monthid = m.id
LEFT JOIN AircraftUtilization ON timeid = d.id
GROUP BY m.id, y
"""

ETL_VALIDATED_RUN = quality.VALIDATED_UTILIZATION

# Each entry is (table, check type, column, predicate that matches violating rows).
_CONSTRAINT_CHECKS = [
    ("AircraftDimension", "not_null", "model", "model IS NULL"),
    ("AircraftDimension", "not_null", "manufacturer", "manufacturer IS NULL"),
    ("AircraftDimension", "width", "id", "length(id) > 6"),
    ("AircraftDimension", "width", "model", "length(model) > 100"),
    ("AircraftDimension", "width", "manufacturer", "length(manufacturer) > 100"),
    ("Months", "not_null", "y", "y IS NULL"),
    ("Months", "width", "id", "length(id) > 7"),
    ("Months", "width", "y", "abs(y) > 9999"),
    ("TemporalDimension", "not_null", "monthid", "monthid IS NULL"),
    ("TemporalDimension", "width", "monthid", "length(monthid) > 7"),
    ("PeopleDimension", "not_null", "role", "role IS NULL"),
    ("PeopleDimension", "domain", "role", "role NOT IN ('P', 'M')"),
    ("PeopleDimension", "width", "id", "length(id) > 6"),
    ("PeopleDimension", "width", "airport", "length(airport) > 3"),
    ("PeopleDimension", "width", "role", "length(role) > 1"),
    ("AircraftUtilization", "width", "aircraftid", "length(aircraftid) > 6"),
    *(
        (
            "AircraftUtilization",
            "width",
            m,
            f"abs({m}) > {999 if m == 'delayedminutes' else 99}",
        )
        for m in _MEASURES
    ),
    ("LogBookReporting", "not_null", "counter", "counter IS NULL"),
    ("LogBookReporting", "width", "aircraftid", "length(aircraftid) > 6"),
    ("LogBookReporting", "width", "monthid", "length(monthid) > 7"),
    ("LogBookReporting", "width", "personid", "length(personid) > 6"),
    ("LogBookReporting", "width", "counter", "abs(counter) > 99"),
    *(
        (
            child,
            "foreign_key",
            key,
            f"NOT EXISTS (FROM {parent} p WHERE p.id = t.{key})",
        )
        for child, key, parent in (
            ("TemporalDimension", "monthid", "Months"),
            ("AircraftUtilization", "aircraftid", "AircraftDimension"),
            ("AircraftUtilization", "timeid", "TemporalDimension"),
            ("LogBookReporting", "aircraftid", "AircraftDimension"),
            ("LogBookReporting", "monthid", "Months"),
            ("LogBookReporting", "personid", "PeopleDimension"),
        )
    ),
]

CONSTRAINT_AUDIT = _WITH_STAR + _union_all_sql(
    [
        *(f"""
SELECT '{name}' AS table_name, 'primary_key' AS check_kind, '*' AS column_name,
       count(*) - count(DISTINCT row({key_cols}))
           FILTER ({key_cols.replace(",", " IS NOT NULL AND ")} IS NOT NULL) AS violations
FROM {name}
""" for name, (_, key_cols, _) in _TABLES.items()),
        *(
            f"SELECT '{table}', '{kind}', '{column}', count(*) FROM {table} t WHERE {predicate}"
            for table, kind, column, predicate in _CONSTRAINT_CHECKS
        ),
    ]
)

_WITH_OUTCOMES = f"""
{_WITH_STAR}, dimension_faults(table_name, id, fault) AS (
    SELECT 'AircraftDimension', id, CASE WHEN id IS NULL THEN 'null_value'
        WHEN length(id) > 6 OR length(model) > 100 OR length(manufacturer) > 100 THEN 'too_wide' END
    FROM AircraftDimension
    UNION ALL SELECT 'Months', id, if(y > 9999, 'too_wide', NULL) FROM Months
    UNION ALL SELECT 'TemporalDimension', id::VARCHAR, if(length(monthid) > 7, 'too_wide', NULL)
    FROM TemporalDimension
    UNION ALL SELECT 'PeopleDimension', id, CASE WHEN id IS NULL OR role IS NULL THEN 'null_value'
        WHEN length(id) > 6 OR length(airport) > 3 THEN 'too_wide' END
    FROM PeopleDimension
), loaded AS (SELECT table_name || ':' || id AS id FROM dimension_faults WHERE fault IS NULL),
report_outcomes AS (
    SELECT *, CASE WHEN length(aircraftid) > 6 OR length(monthid) > 7 OR length(personid) > 6
                   THEN 'too_wide'
                   WHEN 'AircraftDimension:' || aircraftid NOT IN (FROM loaded)
                     OR 'Months:' || monthid NOT IN (FROM loaded)
                     OR 'PeopleDimension:' || personid NOT IN (FROM loaded) THEN 'missing_parent'
                   ELSE 'loaded' END AS outcome
    FROM LogBookReporting
)
"""

LOAD_WITH_CONSTRAINTS = f"""
{_WITH_OUTCOMES}
SELECT table_name, outcome, count(*) AS row_count FROM (
    SELECT table_name,
           coalesce(fault, if(row_number() OVER (PARTITION BY table_name, id, fault) > 1,
                              'duplicate_key', 'loaded')) AS outcome
    FROM dimension_faults
    UNION ALL SELECT 'AircraftUtilization', CASE
        WHEN length(aircraftid) > 6 OR flighthours < -99 OR delayedminutes < -999 THEN 'too_wide'
        WHEN 'AircraftDimension:' || aircraftid NOT IN (FROM loaded)
          OR 'TemporalDimension:' || timeid NOT IN (FROM loaded) THEN 'missing_parent'
        ELSE 'loaded' END
    FROM AircraftUtilization
    UNION ALL SELECT 'LogBookReporting', outcome FROM report_outcomes
) GROUP BY ALL
"""

DATABASE_LOAD = f"""
{_WITH_OUTCOMES}
SELECT * EXCLUDE outcome FROM report_outcomes
WHERE outcome = 'loaded' AND aircraftid NOT LIKE '% ' AND personid NOT LIKE '% '
"""
