"""DuckDB reference queries for the star schema jobs, run against views of the source tables.

The queries share no code with the jobs and are not designed to scale. Tests compare the results.
"""

OBSERVED_AIRCRAFT = """
SELECT aircraftregistration AS id FROM flights
UNION SELECT aircraftregistration FROM technicallogbookorders
"""

AIRCRAFT_DIMENSION = f"""
SELECT id, coalesce(aircraft_model, 'UNK') AS model, coalesce(manufacturer, 'UNK') AS manufacturer
FROM ({OBSERVED_AIRCRAFT}) LEFT JOIN aircraft_lookup ON id = aircraft_reg_code
"""

PEOPLE_DIMENSION = """
SELECT reporteurid AS id, coalesce(airport, 'UNK') AS airport,
       CASE reporteurclass WHEN 'MAREP' THEN 'M' WHEN 'PIREP' THEN 'P' END AS role
FROM (SELECT DISTINCT reporteurid, reporteurclass FROM technicallogbookorders)
LEFT JOIN personnel_lookup USING (reporteurid)
"""

TEMPORAL_DIMENSION = """
WITH spans(first_moment, last_moment) AS (
    SELECT reportingdate::TIMESTAMP, reportingdate::TIMESTAMP FROM technicallogbookorders
    UNION ALL SELECT starttime, starttime + to_seconds(duration) FROM maintenanceevents
    UNION ALL SELECT scheduleddeparture, scheduledarrival FROM flights
    UNION ALL SELECT actualdeparture, actualarrival FROM flights
), bounds AS (
    SELECT min(first_moment)::DATE AS first_day,
           (max(last_moment) - INTERVAL 1 MICROSECOND)::DATE + 1 AS final_day
    FROM spans
)
SELECT midnight::DATE AS id, strftime(midnight, '%Y-%m') AS monthid
FROM (SELECT unnest(generate_series(first_day, final_day, INTERVAL 1 DAY)) AS midnight FROM bounds)
"""

MONTHS_DIMENSION = f"""
SELECT DISTINCT d.monthid AS id, year(d.id)::INT AS y FROM ({TEMPORAL_DIMENSION}) d
"""

FLIGHT_MEASURES = """
SELECT src_seq, aircraftregistration AS aircraftid, scheduleddeparture::DATE AS timeid,
       coalesce(epoch_us(actualarrival) - epoch_us(actualdeparture), 0) / 36e8 AS flighthours,
       (cancelled IS NOT TRUE)::INT AS flightcycles,
       (cancelled IS TRUE)::INT AS cancellations,
       (delaycode IS NOT NULL)::INT AS delays,
       delays * coalesce(epoch_us(actualdeparture) - epoch_us(scheduleddeparture), 0) / 6e7
           AS delayedminutes
FROM flights
"""

MAINTENANCE_EVENT_DATES = """
SELECT src_seq, starttime::DATE AS timeid, strftime(starttime, '%Y-%m') AS monthid,
       year(starttime)::INT AS y, starttime + to_seconds(duration) AS endtime,
       (endtime - INTERVAL 1 MICROSECOND)::DATE + 1 AS end_day,
       (kind IN ('Maintenance', 'Revision') IS TRUE)::INT AS scheduled,
       (kind IN ('Delay', 'AircraftOnGround', 'Safety') IS TRUE)::INT AS unscheduled
FROM maintenanceevents
"""

DAILY_MEASURES_UNROUNDED = """
WITH flying AS (
    SELECT aircraftregistration AS aircraftid, scheduleddeparture::DATE AS timeid,
           sum(epoch_us(actualarrival) - epoch_us(actualdeparture)) / 36e8 AS flown,
           count(*) FILTER (cancelled IS NOT TRUE) AS cycles,
           count(*) FILTER (cancelled) AS called_off,
           count(delaycode) AS coded,
           sum(epoch_us(actualdeparture) - epoch_us(scheduleddeparture))
               FILTER (delaycode IS NOT NULL) / 6e7 AS waited
    FROM flights GROUP BY ALL
), grounded AS (
    SELECT aircraftregistration AS aircraftid, starttime::DATE AS timeid,
           count(*) FILTER (kind IN ('Maintenance', 'Revision')) AS planned,
           count(*) FILTER (kind IN ('Delay', 'AircraftOnGround', 'Safety')) AS unplanned
    FROM maintenanceevents GROUP BY ALL
)
SELECT aircraftid, timeid,
       coalesce(planned, 0) AS scheduledoutofservice,
       coalesce(unplanned, 0) AS unscheduledoutofservice,
       coalesce(flown, 0) AS flighthours, coalesce(cycles, 0) AS flightcycles,
       coalesce(coded, 0) AS delays, coalesce(waited, 0) AS delayedminutes,
       coalesce(called_off, 0) AS cancellations,
       CASE WHEN planned IS NULL THEN 'flights' WHEN cycles IS NULL THEN 'maintenance'
            ELSE 'both' END AS found_in
FROM flying FULL JOIN grounded USING (aircraftid, timeid)
WHERE aircraftid IS NOT NULL AND timeid IS NOT NULL
"""

FAILED_UTILIZATION_KEY = f"""
CASE WHEN aircraftid NOT IN (SELECT id FROM ({OBSERVED_AIRCRAFT}) WHERE id IS NOT NULL)
     THEN 'aircraftid'
     WHEN timeid NOT IN (SELECT id FROM ({TEMPORAL_DIMENSION})) THEN 'timeid' END
"""

KEY_CHECKED_DAILY_MEASURES = f"""
SELECT {FAILED_UTILIZATION_KEY} AS failed_key, * EXCLUDE found_in FROM ({DAILY_MEASURES_UNROUNDED})
"""

STORED_MEASURES = """
least(scheduledoutofservice, 99)::INT AS scheduledoutofservice,
least(unscheduledoutofservice, 99)::INT AS unscheduledoutofservice,
least(round_even(flighthours, 0), 99)::INT AS flighthours,
least(flightcycles, 99)::INT AS flightcycles,
least(delays, 99)::INT AS delays,
least(round_even(delayedminutes, 0), 999)::INT AS delayedminutes,
least(cancellations, 99)::INT AS cancellations
"""

AIRCRAFT_UTILIZATION_FACT = f"""
SELECT aircraftid, timeid, {STORED_MEASURES} FROM ({KEY_CHECKED_DAILY_MEASURES}) WHERE failed_key IS NULL
"""

UTILIZATION_KEY_REJECTS = (
    f"SELECT * FROM ({KEY_CHECKED_DAILY_MEASURES}) WHERE failed_key IS NOT NULL"
)

MONTHLY_REPORTS = """
SELECT aircraftregistration AS aircraftid, strftime(reportingdate, '%Y-%m') AS monthid,
       reporteurid AS personid, count(*) AS counter
FROM technicallogbookorders
WHERE aircraftid IS NOT NULL AND monthid IS NOT NULL AND personid IS NOT NULL
GROUP BY ALL
"""

LOGBOOK_REPORTING_FACT = f"""
SELECT * REPLACE (least(counter, 99)::INT AS counter) FROM ({MONTHLY_REPORTS})
"""

KEY_CHECK_REPORT = f"""
WITH days AS ({KEY_CHECKED_DAILY_MEASURES})
SELECT 'AircraftUtilization' AS fact_name, 'aircraftid' AS key_name, count(*) AS checked,
       count(*) FILTER (failed_key = 'aircraftid') AS dropped,
       count(DISTINCT aircraftid) FILTER (failed_key = 'aircraftid') AS missing_ids
FROM days
UNION ALL
SELECT 'AircraftUtilization', 'timeid', count(*), count(failed_key),
       count(DISTINCT timeid) FILTER (failed_key = 'timeid')
FROM days WHERE failed_key IS DISTINCT FROM 'aircraftid'
UNION ALL
SELECT 'LogBookReporting', unnest(['aircraftid', 'monthid', 'personid']), count(*), 0, 0
FROM ({MONTHLY_REPORTS})
"""

# Prepend these CTEs to a query to read the source tables as of 1 February 2024.
SOURCES_BEFORE_CUTOFF = """
WITH flights AS (FROM main.flights WHERE recordedat < '2024-02-01'),
     maintenanceevents AS (FROM main.maintenanceevents WHERE recordedat < '2024-02-01'),
     technicallogbookorders AS (FROM main.technicallogbookorders WHERE recordedat < '2024-02-01')
"""

LOGBOOK_KEY_REJECTS = f"""
WITH aircraft AS ({SOURCES_BEFORE_CUTOFF} FROM ({OBSERVED_AIRCRAFT})),
     months AS ({SOURCES_BEFORE_CUTOFF} FROM ({MONTHS_DIMENSION})),
     people AS ({SOURCES_BEFORE_CUTOFF} SELECT reporteurid AS id FROM technicallogbookorders)
FROM (
    SELECT CASE WHEN NOT EXISTS (FROM aircraft WHERE id = aircraftid) THEN 'aircraftid'
                WHEN NOT EXISTS (FROM months WHERE id = monthid) THEN 'monthid'
                WHEN NOT EXISTS (FROM people WHERE id = personid) THEN 'personid'
           END AS failed_key, *
    FROM ({MONTHLY_REPORTS})
) WHERE failed_key IS NOT NULL
"""

LOOKUP_MISSES = """
WITH seen(lookup_name, id) AS (
    SELECT 'aircraft', aircraftregistration FROM flights
    UNION ALL SELECT 'aircraft', aircraftregistration FROM technicallogbookorders
    UNION ALL SELECT 'personnel', reporteurid FROM technicallogbookorders
), listed(list, code, attribute) AS (
    SELECT 'aircraft', aircraft_reg_code, manufacturer FROM aircraft_lookup
    UNION ALL SELECT 'personnel', reporteurid, airport FROM personnel_lookup
)
FROM (
    SELECT lookup_name, id,
           CASE WHEN NOT EXISTS (FROM listed WHERE list = lookup_name AND code = id) THEN 'absent'
                WHEN EXISTS (FROM listed WHERE list = lookup_name AND code = id
                             AND attribute IS NULL) THEN 'null_attribute' END AS reason,
           source_rows
    FROM (SELECT lookup_name, id, count(*) AS source_rows FROM seen GROUP BY ALL)
) WHERE reason IS NOT NULL
"""

MEASURE_CAPS = """
SELECT if(measure_name = 'counter', 'LogBookReporting', 'AircraftUtilization') AS fact_name,
       measure_name, if(measure_name = 'delayedminutes', 999, 99) AS cap
FROM unnest(['scheduledoutofservice', 'unscheduledoutofservice', 'flighthours', 'flightcycles',
             'delays', 'delayedminutes', 'cancellations', 'counter']) t(measure_name)
"""

UNCAPPED_VALUES = f"""
SELECT failed_key, measure_name, amount::DOUBLE AS amount FROM ({KEY_CHECKED_DAILY_MEASURES})
UNPIVOT (amount FOR measure_name IN (COLUMNS(* EXCLUDE (failed_key, aircraftid, timeid))))
UNION ALL SELECT NULL, 'counter', counter FROM ({MONTHLY_REPORTS})
"""

OVERFLOW_REPORT = f"""
SELECT fact_name, measure_name, cap, count(*) FILTER (compared > cap) AS rows_over,
       max(compared) AS max_value
FROM ({MEASURE_CAPS}) LEFT JOIN (
    SELECT measure_name, if(measure_name = 'flighthours', round_even(amount, 0), amount) AS compared
    FROM ({UNCAPPED_VALUES}) WHERE failed_key IS NULL
) USING (measure_name)
GROUP BY fact_name, measure_name, cap
"""
