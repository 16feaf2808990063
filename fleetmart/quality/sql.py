"""DuckDB reference queries for the data quality jobs, run against views of the source tables.

The queries are implemented independently of the jobs and are not designed to scale. Tests compare
their results with the job output.
"""

from fleetmart.star.sql import (
    AIRCRAFT_UTILIZATION_FACT,
    FLIGHT_MEASURES,
    MAINTENANCE_EVENT_DATES,
    MEASURE_CAPS,
    UNCAPPED_VALUES,
)

WELL_FORMED_ID = """
(regexp_full_match(flightid, '[0-9]{6}-[A-Z]{3}-[A-Z]{3}-[0-9]{4}-[A-Z]{2}-[A-Z]{3}') IS TRUE)
"""

AIRPORTS_MATCH_ID = """
((departureairport = string_split(flightid, '-')[2]
  AND arrivalairport = string_split(flightid, '-')[3]) IS TRUE)
"""

ID_DATE = """
CASE WHEN regexp_matches(flightid, '^[0-9]{6}') THEN try_strptime(flightid[:6], '%d%m%y')::DATE END
"""


def _validated_flights_sql(exempt_condition: str) -> str:
    return f"""
WITH early AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY flightid ORDER BY src_seq) > 1 THEN 'BR11'
        WHEN NOT {WELL_FORMED_ID} THEN 'BR12'
        WHEN scheduledarrival <= scheduleddeparture THEN 'BR13'
        WHEN (actualdeparture IS NULL OR actualarrival IS NULL) AND NOT {exempt_condition} THEN 'BR18a'
        WHEN actualarrival <= actualdeparture THEN 'BR18b'
        WHEN scheduledarrival > scheduleddeparture + INTERVAL 24 HOUR THEN 'BR14'
    END AS early_rule
    FROM flights
)
SELECT * EXCLUDE early_rule, CASE
    WHEN early_rule IS NOT NULL THEN early_rule
    WHEN aircraftregistration IS NOT NULL AND scheduleddeparture < lag(scheduledarrival) OVER (
        PARTITION BY aircraftregistration, early_rule
        ORDER BY scheduleddeparture NULLS LAST, src_seq) THEN 'BR16'
    WHEN NOT {AIRPORTS_MATCH_ID} THEN 'BR17'
END AS failed_rule
FROM early
"""


def _deduplicate_sql(table: str, key: str, columns: str) -> str:
    return f"""
SELECT {key}, src_seq, {columns}, count(*) OVER (PARTITION BY {key}) - 1 AS removed
FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY src_seq) = 1
"""


VALIDATE_FLIGHTS = (
    f"SELECT src_seq, flightid, failed_rule FROM ({_validated_flights_sql('FALSE')})"
)

_EVENT_RULES = {
    "BR6": "mel NOT IN ('A', 'B', 'C', 'D')",
    "BR7": "airport IS NULL",
    "BR10a": "kind = 'Maintenance' AND duration > 86400",
    "BR10b": "kind = 'Delay' AND duration > 3600",
    "BR10c": "kind = 'AircraftOnGround' AND duration NOT BETWEEN 3600 AND 86400",
    "BR10d": "kind = 'Revision' AND duration NOT BETWEEN 86400 AND 31 * 86400",
}

VALIDATED_EVENTS = f"""
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY maintenanceid ORDER BY src_seq) > 1 THEN 'BR3'
    {" ".join(f"WHEN {condition} THEN '{rule_id}'" for rule_id, condition in _EVENT_RULES.items())}
END AS failed_rule
FROM maintenanceevents
"""

VALIDATE_MAINTENANCE_EVENTS = (
    f"SELECT src_seq, maintenanceid, failed_rule FROM ({VALIDATED_EVENTS})"
)

VALIDATE_INTERRUPTIONS = f"""
WITH dated AS (
    SELECT *, {ID_DATE} AS id_date,
           CASE WHEN id_date IS NULL THEN 'unparsed' WHEN id_date = departure::DATE THEN 'ok'
                ELSE 'repaired' END AS date_check
    FROM operationinterruption
), firsts AS (FROM flights QUALIFY row_number() OVER (PARTITION BY flightid ORDER BY src_seq) = 1)
SELECT i.src_seq, i.flightid,
       if(date_check = 'repaired', id_date::TIMESTAMP, departure) AS departure, date_check,
       CASE WHEN f.src_seq IS NULL THEN 'BR9a' WHEN f.delaycode IS NULL THEN 'BR9b' END
           AS failed_rule
FROM dated i LEFT JOIN firsts f ON i.flightid = f.flightid
"""

VALIDATE_LOGBOOK = """
SELECT src_seq, workorderid, reporteurclass,
       CASE WHEN reporteurclass IN ('PIREP', 'MAREP') THEN NULL ELSE 'BR5' END AS failed_rule
FROM technicallogbookorders
"""

UNIQUE_WORK_PACKAGES = _deduplicate_sql(
    "workpackages", "workpackageid", "executiondate, executionplace"
)

UNIQUE_WORK_ORDERS = _deduplicate_sql(
    "workorders", "workorderid", "workpackageid, aircraftregistration, executiondate"
)

UNIQUE_ATTACHMENTS = _deduplicate_sql("attachments", "file", "maintenanceid, sizebytes")

VALIDATED_UTILIZATION = f"""
WITH judged_flights AS ({_validated_flights_sql("(cancelled IS TRUE)")}),
     judged_events AS ({VALIDATED_EVENTS}),
     reports AS (FROM technicallogbookorders)
FROM (
    WITH flights AS (FROM judged_flights WHERE failed_rule IS NULL),
         maintenanceevents AS (FROM judged_events WHERE failed_rule IS NULL),
         technicallogbookorders AS (FROM reports WHERE reporteurclass IN ('PIREP', 'MAREP'))
    FROM ({AIRCRAFT_UTILIZATION_FACT})
)
"""

VALIDATION_IMPACT = f"""
SELECT aircraftid, timeid, if(v.delays IS NULL, 'removed', 'changed') AS effect,
       coalesce(v.scheduledoutofservice, 0) - r.scheduledoutofservice AS scheduledoutofservice,
       coalesce(v.unscheduledoutofservice, 0) - r.unscheduledoutofservice
           AS unscheduledoutofservice,
       coalesce(v.flighthours, 0) - r.flighthours AS flighthours,
       coalesce(v.flightcycles, 0) - r.flightcycles AS flightcycles,
       coalesce(v.delays, 0) - r.delays AS delays,
       coalesce(v.delayedminutes, 0) - r.delayedminutes AS delayedminutes,
       coalesce(v.cancellations, 0) - r.cancellations AS cancellations
FROM (({AIRCRAFT_UTILIZATION_FACT}) EXCEPT ({VALIDATED_UTILIZATION})) r
LEFT JOIN ({VALIDATED_UTILIZATION}) v USING (aircraftid, timeid)
"""

INDEPENDENT_FLIGHT_CHECKS = f"""
FROM (
    SELECT src_seq, strftime(scheduleddeparture, '%Y-%m') AS monthid,
           row_number() OVER (PARTITION BY flightid ORDER BY src_seq) > 1 AS BR11,
           NOT {WELL_FORMED_ID} AS BR12,
           scheduledarrival <= scheduleddeparture AS BR13,
           scheduledarrival > scheduleddeparture + INTERVAL 24 HOUR AS BR14,
           aircraftregistration IS NOT NULL AND scheduleddeparture < lag(scheduledarrival) OVER (
               PARTITION BY aircraftregistration
               ORDER BY scheduleddeparture NULLS LAST, src_seq) AS BR16,
           NOT {AIRPORTS_MATCH_ID} AS BR17,
           actualdeparture IS NULL OR actualarrival IS NULL AS BR18a,
           actualarrival <= actualdeparture AS BR18b
    FROM flights
) UNPIVOT INCLUDE NULLS (broken FOR rule_id IN (COLUMNS(* EXCLUDE (src_seq, monthid))))
"""

FLIGHT_QUALITY_BY_MONTH = f"""
SELECT monthid, rule_id, count(*) AS checked, count(*) FILTER (broken) AS violations,
       violations / checked AS violation_share
FROM ({INDEPENDENT_FLIGHT_CHECKS}) GROUP BY monthid, rule_id
"""

_IS_DUPLICATE_TEMPLATE = "src_seq > min(src_seq) OVER (PARTITION BY {})"
_SINGLE_TABLE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}', src_seq, if({condition}, '{rule_id}', NULL) FROM {table}"
    for table, rule_id, condition in [
        ("workpackages", "BR1", _IS_DUPLICATE_TEMPLATE.format("workpackageid")),
        ("workorders", "BR2", _IS_DUPLICATE_TEMPLATE.format("workorderid")),
        ("maintenanceevents", "BR3", _IS_DUPLICATE_TEMPLATE.format("maintenanceid")),
        ("attachments", "BR4", _IS_DUPLICATE_TEMPLATE.format("file")),
        *(("maintenanceevents", *rule) for rule in _EVENT_RULES.items()),
    ]
)

RULE_VIOLATIONS = f"""
WITH flights AS (SELECT DISTINCT * FROM main.flights)
SELECT DISTINCT * FROM (
    SELECT 'flights' AS table_name, src_seq, rule_id FROM ({INDEPENDENT_FLIGHT_CHECKS}) WHERE broken
    UNION ALL SELECT 'technicallogbookorders', src_seq, failed_rule FROM ({VALIDATE_LOGBOOK})
    UNION ALL SELECT 'operationinterruption', src_seq,
                     unnest([failed_rule, if(date_check = 'repaired', 'BR8', NULL)])
    FROM ({VALIDATE_INTERRUPTIONS})
    UNION ALL {_SINGLE_TABLE_VIOLATIONS}
) WHERE rule_id IS NOT NULL
"""

RECORDING_LAGS = """
WITH lags(table_name, lag_days) AS (
    SELECT 'flights', recordedat::DATE - scheduleddeparture::DATE FROM flights
    UNION ALL SELECT 'maintenanceevents', recordedat::DATE - starttime::DATE FROM maintenanceevents
    UNION ALL SELECT 'technicallogbookorders', recordedat::DATE - reportingdate
    FROM technicallogbookorders
)
SELECT DISTINCT table_name, lag_days::INT AS lag_days,
       count(*) OVER (PARTITION BY table_name, lag_days) AS row_count,
       cume_dist() OVER (PARTITION BY table_name ORDER BY lag_days) AS cumulative_share
FROM lags WHERE lag_days IS NOT NULL
"""

FLIGHT_ID_PARTS = f"""
SELECT flightid, count(*) AS row_count, {WELL_FORMED_ID} AS well_formed, {ID_DATE} AS id_date,
       string_split(flightid, '-')[2] AS origin, string_split(flightid, '-')[3] AS destination
FROM flights WHERE flightid IS NOT NULL GROUP BY flightid
"""

_CONTENT_COLUMNS = (
    "actualarrival",
    "actualdeparture",
    "aircraftregistration",
    "arrivalairport",
    "cancelled",
    "delaycode",
    "departureairport",
    "scheduledarrival",
    "scheduleddeparture",
)
_COLUMN_CONFLICT_EXPRS = [
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _CONTENT_COLUMNS
]

DUPLICATE_KEY_CONFLICTS = f"""
SELECT flightid, count(*) AS row_count, count(DISTINCT src_seq) AS records,
       count(DISTINCT row({", ".join(_CONTENT_COLUMNS)})) AS versions,
       concat_ws(',', {", ".join(_COLUMN_CONFLICT_EXPRS)}) AS differing_columns
FROM flights WHERE flightid IS NOT NULL GROUP BY flightid HAVING count(*) > 1
"""

DUPLICATE_FLIGHT_CLUSTERS = """
WITH RECURSIVE records AS (SELECT DISTINCT * FROM flights),
links(here, there) AS (
    SELECT a.src_seq, b.src_seq FROM records a JOIN records b USING (flightid)
    WHERE flightid <> '' AND a.src_seq <> b.src_seq
    UNION
    SELECT a.src_seq, b.src_seq FROM records a JOIN records b
    USING (aircraftregistration, scheduleddeparture, departureairport, arrivalairport)
    WHERE a.src_seq <> b.src_seq
), reach(src_seq, reached) AS (
    SELECT here, here FROM links
    UNION SELECT src_seq, there FROM reach JOIN links ON here = reached
), clusters AS (SELECT src_seq, min(reached) AS cluster_id FROM reach GROUP BY src_seq)
SELECT src_seq, flightid, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM clusters JOIN records USING (src_seq)
"""

# DuckDB computes edit distance on bytes, so replace each non-ASCII character with one '?' first.
INTERRUPTION_ID_SUGGESTIONS = f"""
WITH unmatched AS (
    SELECT DISTINCT flightid,
           upper(regexp_replace(trim(flightid, ' '), '[^[:ascii:]]', '?', 'g')) AS tidied
    FROM operationinterruption ANTI JOIN flights USING (flightid) WHERE flightid IS NOT NULL
), real_ids AS (SELECT DISTINCT flightid AS candidate FROM flights WHERE {WELL_FORMED_ID}),
near AS (
    SELECT flightid, candidate, levenshtein(tidied, candidate)::INT AS distance
    FROM unmatched, real_ids WHERE length(tidied) BETWEEN 25 AND 27 AND distance <= 1
)
SELECT flightid, count(candidate) AS candidates,
       first(candidate ORDER BY distance, candidate) AS suggestion, min(distance) AS edits
FROM unmatched LEFT JOIN near USING (flightid) GROUP BY flightid
"""

SLOT_OVERLAPS = """
SELECT *, lag(scheduleddeparture) OVER booked AS previous_departure,
       lag(scheduledarrival) OVER booked AS previous_arrival,
       (epoch_us(previous_arrival) - epoch_us(scheduleddeparture)) / 6e7 AS minutes_early
FROM slots WHERE aircraftregistration IS NOT NULL AND scheduleddeparture IS NOT NULL
WINDOW booked AS (
    PARTITION BY aircraftregistration ORDER BY scheduleddeparture, scheduledarrival NULLS LAST)
QUALIFY scheduleddeparture < previous_arrival
"""

CONFLICT_FREE_SCHEDULE = """
WITH RECURSIVE valid AS (
    SELECT DISTINCT * FROM slots
    WHERE aircraftregistration IS NOT NULL AND scheduledarrival > scheduleddeparture
), shortest(aircraft, leaves, lands) AS (
    SELECT aircraftregistration, scheduleddeparture, min(scheduledarrival) FROM valid GROUP BY ALL
), linked AS MATERIALIZED (
    SELECT a.*, b.leaves AS next_leaves
    FROM shortest a ASOF LEFT JOIN shortest b ON a.aircraft = b.aircraft AND a.lands <= b.leaves
), chain AS (
    (FROM linked QUALIFY leaves = min(leaves) OVER (PARTITION BY aircraft))
    UNION ALL
    SELECT l.* FROM chain c JOIN linked l ON l.aircraft = c.aircraft AND l.leaves = c.next_leaves
)
SELECT valid.*, aircraft IS NOT NULL AS kept
FROM valid LEFT JOIN chain
ON aircraft = aircraftregistration AND leaves = scheduleddeparture AND lands = scheduledarrival
"""

SLOT_RECONCILIATION = """
WITH booked(aircraftid, starts, ends, is_booked) AS (SELECT DISTINCT *, TRUE FROM slots),
flown(aircraftid, starts, ends, is_flown) AS (
    SELECT DISTINCT aircraftregistration, scheduleddeparture, scheduledarrival, TRUE FROM flights
), serviced(aircraftid, starts, ends, is_serviced) AS (
    SELECT DISTINCT aircraftregistration, starttime, starttime + to_seconds(duration), TRUE
    FROM maintenanceevents
)
SELECT aircraftid, strftime(starts, '%Y-%m') AS monthid,
       count(*) FILTER (is_booked AND is_flown) AS flight_slots,
       count(*) FILTER (is_flown IS NULL AND is_serviced) AS maintenance_slots,
       count(*) FILTER (is_flown IS NULL AND is_serviced IS NULL) AS unused_slots,
       count(*) FILTER (is_booked IS NULL) AS unbooked_flights
FROM booked FULL JOIN flown USING (aircraftid, starts, ends)
LEFT JOIN serviced USING (aircraftid, starts, ends)
WHERE aircraftid IS NOT NULL AND starts IS NOT NULL AND ends IS NOT NULL
GROUP BY ALL
"""

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM (DESCRIBE FROM {table}) LEFT JOIN (
    SELECT column_name, cell, count(*) AS n FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))) GROUP BY ALL
) USING (column_name)
GROUP BY column_name
""" for table in ("flights", "maintenanceevents", "technicallogbookorders"))

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
SELECT '{child}' AS child_table, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
       count(*) AS row_count
FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}
"""
    for child, column, parent in (
        ("operationinterruption", "flightid", "flights"),
        ("technicallogbookorders", "workorderid", "workorders"),
        ("workorders", "workpackageid", "workpackages"),
        ("attachments", "maintenanceid", "maintenanceevents"),
    )
)

FACT_RECONCILIATION = f"""
WITH source_values AS (
    SELECT measure_name, amount::DOUBLE AS amount FROM ({FLIGHT_MEASURES})
    UNPIVOT (amount FOR measure_name IN (COLUMNS(* EXCLUDE (src_seq, aircraftid, timeid))))
    UNION ALL SELECT 'scheduledoutofservice', scheduled FROM ({MAINTENANCE_EVENT_DATES})
    UNION ALL SELECT 'unscheduledoutofservice', unscheduled FROM ({MAINTENANCE_EVENT_DATES})
    UNION ALL SELECT 'counter', 1 FROM technicallogbookorders
), at_source AS (SELECT measure_name, fsum(amount) AS total FROM source_values GROUP BY ALL)
SELECT measure_name, coalesce(total, 0) AS source_total, coalesce(fsum(amount), 0) AS keyed_total,
       coalesce(fsum(amount) FILTER (failed_key IS NULL), 0) AS accepted_total,
       coalesce(sum(round_even(amount, 0)) FILTER (failed_key IS NULL), 0)::BIGINT AS rounded_total,
       coalesce(sum(least(round_even(amount, 0), cap))
                FILTER (failed_key IS NULL AND amount IS NOT NULL), 0)::BIGINT AS stored_total
FROM ({MEASURE_CAPS}) LEFT JOIN at_source USING (measure_name)
LEFT JOIN ({UNCAPPED_VALUES}) USING (measure_name)
GROUP BY measure_name, total
"""
