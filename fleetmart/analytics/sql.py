"""What the reports return, as plain DuckDB SQL over views of the source tables.

The statements share no code with the jobs and make no attempt to scale. Tests compare the two.
"""

from fleetmart.star.sql import (
    AIRCRAFT_DIMENSION,
    AIRCRAFT_UTILIZATION_FACT,
    LOGBOOK_REPORTING_FACT,
    PEOPLE_DIMENSION,
)


def _build_dedup_query(table: str, key: str) -> str:
    return f"""
FROM {table} WHERE {key} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY src_seq) = 1
"""


DEDUPLICATED_FLIGHTS = _build_dedup_query("flights", "flightid")

FLOWN_FLIGHTS = f"""
SELECT *, aircraftregistration AS aircraftid FROM ({DEDUPLICATED_FLIGHTS})
WHERE aircraftid IS NOT NULL AND cancelled IS NOT TRUE AND actualarrival > actualdeparture
"""

DOWNTIMES = f"""
SELECT *, aircraftregistration AS aircraftid, starttime + to_seconds(duration) AS endtime
FROM ({_build_dedup_query("maintenanceevents", "maintenanceid")})
WHERE aircraftid IS NOT NULL AND starttime IS NOT NULL AND duration > 0
"""

AIRCRAFT_TYPES = f"""
SELECT id AS aircraftid, manufacturer, model FROM ({AIRCRAFT_DIMENSION})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY manufacturer, model) = 1
"""

MONTHLY_UTILIZATION = f"""
SELECT aircraftid, strftime(timeid, '%Y-%m') AS monthid, count(*) AS aircraft_days,
       sum(COLUMNS(* EXCLUDE (aircraftid, timeid)))::BIGINT
FROM ({AIRCRAFT_UTILIZATION_FACT}) GROUP BY aircraftid, monthid
"""

UTILIZATION_ROLLUP = f"""
SELECT manufacturer, model, y, monthid, count(DISTINCT aircraftid) AS aircraft,
       sum(COLUMNS(* EXCLUDE (aircraftid, manufacturer, model, y, monthid)))::BIGINT
FROM (SELECT *, monthid[:4]::INT AS y
      FROM ({MONTHLY_UTILIZATION}) JOIN ({AIRCRAFT_TYPES}) USING (aircraftid))
GROUP BY ROLLUP (manufacturer, model), ROLLUP (y, monthid) HAVING count(*) > 0
"""

DISPATCH_RELIABILITY_MONTHLY = f"""
WITH rates AS (
    SELECT aircraftid, monthid, flightcycles + cancellations AS planned,
           100 * delays / nullif(planned, 0) AS delay_rate,
           100 * cancellations / nullif(planned, 0) AS cancellation_rate,
           delayedminutes / nullif(delays, 0) AS minutes_per_delay
    FROM ({MONTHLY_UTILIZATION})
)
SELECT a.*, b.delay_rate AS previous_delay_rate
FROM rates a LEFT JOIN rates b ON a.aircraftid = b.aircraftid
AND b.monthid = strftime((a.monthid || '-01')::DATE - 1, '%Y-%m')
"""

ROLLING_UTILIZATION = f"""
WITH fact AS ({AIRCRAFT_UTILIZATION_FACT}), calendar AS (
    SELECT aircraftid,
           unnest(generate_series(min(timeid), max(timeid), INTERVAL 1 DAY))::DATE AS timeid
    FROM fact GROUP BY aircraftid
), filled AS (
    SELECT aircraftid, timeid, coalesce(flighthours, 0) AS flighthours,
           coalesce(flightcycles, 0) AS flightcycles
    FROM calendar LEFT JOIN fact USING (aircraftid, timeid)
)
SELECT *, (sum(flighthours) OVER (days ROWS 6 PRECEDING))::BIGINT AS hours_7d,
       (sum(flighthours) OVER (days ROWS 27 PRECEDING))::BIGINT AS hours_28d,
       (sum(flightcycles) OVER days)::BIGINT AS cycles_to_date
FROM filled WINDOW days AS (PARTITION BY aircraftid ORDER BY timeid)
"""

IDLE_SPELLS = f"""
WITH fact AS ({AIRCRAFT_UTILIZATION_FACT}), spells AS (
    SELECT aircraftid, timeid + 1 AS first_day,
           lead(timeid) OVER (PARTITION BY aircraftid ORDER BY timeid) - 1 AS last_day
    FROM fact WHERE flightcycles > 0
)
SELECT s.*, (last_day - first_day + 1)::INT AS idle_days,
       coalesce(sum(scheduledoutofservice), 0)::BIGINT AS scheduled_events,
       coalesce(sum(unscheduledoutofservice), 0)::BIGINT AS unscheduled_events,
       coalesce(sum(cancellations), 0)::BIGINT AS cancellations
FROM spells s LEFT JOIN fact f
ON s.aircraftid = f.aircraftid AND timeid BETWEEN first_day AND last_day
WHERE idle_days >= 3 GROUP BY ALL
"""

RELIABILITY_ALERTS = f"""
WITH rates AS (
    SELECT aircraftid, monthid, manufacturer, model,
           100 * unscheduledoutofservice / flightcycles AS event_rate
    FROM ({MONTHLY_UTILIZATION}) JOIN ({AIRCRAFT_TYPES}) USING (aircraftid) WHERE flightcycles > 0
)
SELECT *, (event_rate - alert_level > 0.000001) IS TRUE AS alert FROM (
    SELECT a.*, count(b.event_rate) AS peers,
           avg(b.event_rate) + 2 * stddev_samp(b.event_rate) AS alert_level
    FROM rates a LEFT JOIN rates b ON a.aircraftid <> b.aircraftid
    AND a.monthid = b.monthid AND a.manufacturer = b.manufacturer AND a.model = b.model
    GROUP BY ALL
)
"""

LOGBOOK_REPORT_RATES = f"""
WITH classes AS (
    SELECT reporteurid AS personid, bool_or(reporteurclass = 'PIREP') AS pilot,
           bool_or(reporteurclass = 'MAREP') AS mechanic
    FROM technicallogbookorders GROUP BY ALL
), filed AS (
    SELECT aircraftid, monthid, sum(counter) AS by_all,
           sum(counter) FILTER (pilot AND NOT mechanic) AS by_pilots,
           sum(counter) FILTER (mechanic AND NOT pilot) AS by_mechanics
    FROM ({LOGBOOK_REPORTING_FACT}) JOIN classes USING (personid) GROUP BY ALL
)
SELECT *, if(flighthours > 0, 1000 * reports / flighthours, NULL) AS reports_per_1000_hours,
       if(flightcycles > 0, 100 * reports / flightcycles, NULL) AS reports_per_100_cycles
FROM (
    SELECT aircraftid, monthid, coalesce(flighthours, 0) AS flighthours,
           coalesce(flightcycles, 0) AS flightcycles, coalesce(by_all, 0)::BIGINT AS reports,
           coalesce(by_pilots, 0)::BIGINT AS pilot_reports,
           coalesce(by_mechanics, 0)::BIGINT AS maintenance_reports
    FROM ({MONTHLY_UTILIZATION}) FULL JOIN filed USING (aircraftid, monthid)
)
"""

MAINTENANCE_REPORTS_BY_AIRPORT = f"""
WITH staff AS (
    SELECT id AS personid, min(airport) AS airport FROM ({PEOPLE_DIMENSION})
    GROUP BY id HAVING bool_or(role = 'M')
)
SELECT *, reports / sum(reports) OVER (PARTITION BY manufacturer, model) AS model_share FROM (
    SELECT airport, manufacturer, model, sum(counter)::BIGINT AS reports,
           count(DISTINCT personid) AS reporters, count(DISTINCT aircraftid) AS aircraft
    FROM ({LOGBOOK_REPORTING_FACT}) JOIN staff USING (personid)
    JOIN ({AIRCRAFT_TYPES}) USING (aircraftid)
    GROUP BY ALL
)
"""

TOP_REPORTERS = """
SELECT monthid, reporteurclass,
       (row_number() OVER (PARTITION BY monthid, reporteurclass ORDER BY reports DESC, personid))
           ::INT AS place,
       personid, reports, aircraft
FROM (
    SELECT strftime(reportingdate, '%Y-%m') AS monthid, reporteurclass, reporteurid AS personid,
           count(*) AS reports, count(DISTINCT aircraftregistration) AS aircraft
    FROM technicallogbookorders
    WHERE personid IS NOT NULL AND monthid IS NOT NULL AND reporteurclass IN ('PIREP', 'MAREP')
    GROUP BY ALL
) QUALIFY place <= 10
"""

DEFECTS = f"""
SELECT l.aircraftregistration AS aircraftid, reportingdate AS opened_on,
       if(executiondate < reportingdate, reportingdate, executiondate) AS closed_on
FROM ({_build_dedup_query("technicallogbookorders", "workorderid")}) l
LEFT JOIN ({_build_dedup_query("workorders", "workorderid")}) USING (workorderid)
WHERE aircraftid IS NOT NULL AND reportingdate IS NOT NULL
"""

OPEN_DEFECT_BACKLOG = f"""
WITH defects AS (
    SELECT aircraftid, strftime(opened_on, '%Y-%m') AS opens, strftime(closed_on, '%Y-%m') AS closes
    FROM ({DEFECTS})
), months AS (SELECT DISTINCT aircraftid, unnest([opens, closes]) AS monthid FROM defects)
SELECT aircraftid, monthid, count(*) FILTER (opens = monthid) AS opened,
       count(*) FILTER (closes = monthid) AS closed,
       count(*) FILTER (opens <= monthid AND (closes IS NULL OR closes > monthid)) AS open_at_end
FROM months JOIN defects USING (aircraftid) WHERE monthid IS NOT NULL GROUP BY aircraftid, monthid
"""

ROUTE_PUNCTUALITY = f"""
SELECT departureairport, arrivalairport, monthid, count(*) AS planned,
       count(*) FILTER (cancelled) AS cancellations, count(delay) AS measured,
       count(*) FILTER (delay <= 15) AS on_time,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_delay
FROM (
    SELECT *, strftime(scheduleddeparture, '%Y-%m') AS monthid,
           if(cancelled, NULL, epoch_us(actualarrival) - epoch_us(scheduledarrival)) / 6e7 AS delay
    FROM ({DEDUPLICATED_FLIGHTS})
)
WHERE departureairport IS NOT NULL AND arrivalairport IS NOT NULL AND monthid IS NOT NULL
GROUP BY departureairport, arrivalairport, monthid
"""

DELAY_CODE_RANKING = f"""
SELECT departureairport, delaycode, delays, lost / 6e7 AS delayedminutes,
       (row_number() OVER worst_first)::INT AS place,
       sum(lost) OVER worst_first / sum(lost) OVER (PARTITION BY departureairport)
           AS cumulative_share
FROM (
    SELECT departureairport, delaycode, count(*) AS delays,
           sum(epoch_us(actualdeparture) - epoch_us(scheduleddeparture)) AS lost
    FROM ({DEDUPLICATED_FLIGHTS})
    WHERE departureairport IS NOT NULL AND delaycode IS NOT NULL
      AND actualdeparture > scheduleddeparture
    GROUP BY ALL
) WINDOW worst_first AS (PARTITION BY departureairport ORDER BY lost DESC, delaycode)
"""

TURNAROUND_TIMES = f"""
SELECT flightid, aircraftid, lag(flightid) OVER legs AS previous_flightid,
       (epoch_us(actualdeparture) - epoch_us(lag(actualarrival) OVER legs)) / 6e7 AS ground_minutes,
       CASE WHEN ground_minutes < 0 THEN 'overlap'
            WHEN lag(arrivalairport) OVER legs = departureairport THEN 'turn'
            ELSE 'break' END AS status
FROM ({FLOWN_FLIGHTS}) WINDOW legs AS (PARTITION BY aircraftid ORDER BY actualdeparture, flightid)
QUALIFY previous_flightid IS NOT NULL
"""

DELAY_PROPAGATION_CHAINS = f"""
WITH timed AS (
    SELECT *, epoch_us(actualdeparture) - epoch_us(scheduleddeparture) AS delay,
           (delay > 15 * 6e7) IS TRUE AS late
    FROM ({FLOWN_FLIGHTS})
), linked AS (
    SELECT *, (lag(late) OVER legs AND lag(arrivalairport) OVER legs = departureairport
               AND lag(actualarrival) OVER legs + INTERVAL 30 MINUTE > scheduleddeparture
              ) IS TRUE AS continues
    FROM timed WINDOW legs AS (PARTITION BY aircraftid ORDER BY actualdeparture, flightid)
), chained AS (
    SELECT *, count(*) FILTER (NOT continues)
              OVER (PARTITION BY aircraftid ORDER BY actualdeparture, flightid) AS chain
    FROM linked WHERE late
)
SELECT min(flightid) FILTER (NOT continues) AS root_flightid,
       min(delaycode) FILTER (NOT continues) AS root_delaycode, aircraftid, count(*) AS legs,
       sum(delay) FILTER (continues) / 6e7 AS knock_on_minutes
FROM chained GROUP BY aircraftid, chain HAVING count(*) > 1
"""

TIMED_EVENTS = """
SELECT aircraftregistration AS aircraftid, airport, kind, starttime,
       starttime + to_seconds(duration) AS endtime
FROM maintenanceevents WHERE aircraftid IS NOT NULL AND starttime IS NOT NULL AND duration > 0
"""

DAYS_OUT_OF_SERVICE = f"""
WITH known AS (
    SELECT *, kind IN ('Maintenance', 'Revision') AS scheduled FROM ({TIMED_EVENTS})
    WHERE kind IN ('Maintenance', 'Revision', 'Delay', 'AircraftOnGround', 'Safety')
), edges AS (
    SELECT DISTINCT aircraftid, unnest(
        [starttime, endtime]
        || generate_series(date_trunc('month', starttime)::TIMESTAMP, endtime, INTERVAL 1 MONTH)
    ) AS since FROM known
), stretches AS (
    SELECT *, epoch_us(lead(since) OVER (PARTITION BY aircraftid ORDER BY since)) - epoch_us(since)
              AS lasting
    FROM edges
), covered AS (
    SELECT aircraftid, since, lasting, bool_or(scheduled) AS planned,
           bool_or(NOT scheduled) AS unplanned
    FROM stretches JOIN known USING (aircraftid) WHERE since >= starttime AND since < endtime
    GROUP BY ALL
)
SELECT aircraftid, strftime(since, '%Y-%m') AS monthid,
       sum(if(planned, lasting, 0)) / 864e8 AS scheduled_days,
       sum(if(unplanned, lasting, 0)) / 864e8 AS unscheduled_days,
       sum(lasting) / 864e8 AS total_days
FROM covered GROUP BY ALL
"""

FLEET_AVAILABILITY = f"""
WITH fact AS ({AIRCRAFT_UTILIZATION_FACT}), listed AS (
    SELECT aircraftregistration AS aircraftid, entrydate,
           coalesce(retirementdate, 'infinity') AS gone
    FROM aircraft_service_periods WHERE aircraftid IS NOT NULL AND entrydate <= gone
), periods AS (
    FROM listed UNION ALL
    SELECT aircraftid, min(timeid), max(timeid) FROM fact ANTI JOIN listed USING (aircraftid)
    GROUP BY ALL
), members AS (
    SELECT DISTINCT aircraftid, timeid
    FROM periods, (SELECT DISTINCT timeid FROM fact WHERE flightcycles + cancellations > 0)
    WHERE timeid BETWEEN entrydate AND gone
), clipped AS (
    SELECT aircraftid, timeid, epoch_us(greatest(starttime, timeid)) AS since,
           epoch_us(least(endtime, timeid + 1)) AS until
    FROM members JOIN ({TIMED_EVENTS}) USING (aircraftid)
    WHERE kind IN ('Maintenance', 'Revision', 'Delay', 'AircraftOnGround', 'Safety')
      AND since < until
), gains AS (
    SELECT aircraftid, timeid, until - greatest(since, max(until) OVER (
        PARTITION BY aircraftid, timeid ORDER BY since
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS gain
    FROM clipped
), downtime AS (
    SELECT aircraftid, timeid, sum(greatest(gain, 0)) / 864e8 AS down FROM gains GROUP BY ALL
), types AS (
    SELECT aircraft_reg_code AS aircraftid,
           min([coalesce(manufacturer, 'UNK'), coalesce(aircraft_model, 'UNK')]) AS least_type
    FROM aircraft_lookup GROUP BY ALL
)
SELECT coalesce(least_type[1], 'UNK') AS manufacturer, coalesce(least_type[2], 'UNK') AS model,
       strftime(timeid, '%Y-%m') AS monthid, count(DISTINCT aircraftid) AS aircraft,
       count(*) - coalesce(sum(down), 0) AS days_in_service,
       days_in_service / count(*) AS availability,
       coalesce(sum(flighthours), 0) / nullif(days_in_service, 0) AS hours_per_day,
       coalesce(sum(flightcycles), 0) / nullif(days_in_service, 0) AS cycles_per_day
FROM members LEFT JOIN fact USING (aircraftid, timeid) LEFT JOIN downtime USING (aircraftid, timeid)
LEFT JOIN types USING (aircraftid) GROUP BY 1, 2, 3
"""

MAINTENANCE_PEAK_LOAD = f"""
WITH timed AS ({TIMED_EVENTS}), loads AS (
    SELECT airport, a.starttime AS moment, count(DISTINCT b.aircraftid) AS present
    FROM timed a JOIN timed b USING (airport)
    WHERE b.starttime <= a.starttime AND a.starttime < b.endtime GROUP BY ALL
)
SELECT airport,
       (SELECT count(DISTINCT aircraftid) FROM timed WHERE airport = l.airport) AS aircraft,
       max(present) AS peak_aircraft, first(moment ORDER BY present DESC, moment) AS peak_start
FROM loads l GROUP BY airport
"""

FLIGHTS_DURING_MAINTENANCE = f"""
SELECT maintenanceid, aircraftid, kind, count(*) AS flight_count,
       sum(epoch_us(least(actualarrival, endtime)) - epoch_us(greatest(actualdeparture, starttime)))
           / 6e7 AS overlap_minutes
FROM ({DOWNTIMES}) JOIN ({FLOWN_FLIGHTS}) USING (aircraftid)
WHERE actualdeparture < endtime AND actualarrival > starttime GROUP BY ALL
"""

USAGE_BETWEEN_CHECKS = f"""
WITH checks AS (
    SELECT *, lead(check_end) OVER (PARTITION BY aircraftid ORDER BY check_end) AS next_check_end
    FROM (SELECT DISTINCT aircraftid, endtime AS check_end FROM ({DOWNTIMES})
          WHERE kind IN ('Maintenance', 'Revision'))
)
SELECT c.*, count(flightid) AS flightcycles,
       coalesce(sum(epoch_us(actualarrival) - epoch_us(actualdeparture)), 0) / 36e8 AS flighthours
FROM checks c LEFT JOIN ({FLOWN_FLIGHTS}) f ON c.aircraftid = f.aircraftid
AND actualdeparture >= check_end AND actualdeparture < coalesce(next_check_end, 'infinity')
GROUP BY ALL
"""

INTERRUPTION_EVENT_MATCH = f"""
SELECT flightid, f.aircraftregistration AS aircraftid, maintenanceid, kind,
       (epoch_us(starttime) - epoch_us(scheduleddeparture)) / 6e7 AS offset_minutes
FROM ({DEDUPLICATED_FLIGHTS}) f SEMI JOIN operationinterruption USING (flightid)
LEFT JOIN (FROM maintenanceevents WHERE kind IN ('Delay', 'AircraftOnGround', 'Safety')) e
ON e.aircraftregistration = f.aircraftregistration
AND starttime BETWEEN scheduleddeparture - INTERVAL 6 HOUR AND scheduleddeparture + INTERVAL 6 HOUR
QUALIFY row_number() OVER (
    PARTITION BY flightid ORDER BY abs(offset_minutes), starttime, e.src_seq) = 1
"""

EARLIEST_ARRIVAL_FROM_HUB = f"""
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT *, strftime(scheduleddeparture, '%Y-%m') AS monthid FROM ({DEDUPLICATED_FLIGHTS})
    WHERE cancelled IS NOT TRUE AND departureairport IS NOT NULL AND arrivalairport IS NOT NULL
      AND scheduledarrival > scheduleddeparture
), busiest AS (
    SELECT departureairport AS hub FROM legs GROUP BY hub ORDER BY count(*) DESC, hub LIMIT 1
), reached(monthid, airport, arrival) AS (
    SELECT monthid, arrivalairport, min(scheduledarrival)
    FROM legs JOIN busiest ON departureairport = hub GROUP BY ALL
    UNION
    SELECT r.monthid, arrivalairport, min(scheduledarrival)
    FROM reached r JOIN legs l ON l.monthid = r.monthid AND departureairport = airport
    AND scheduleddeparture >= arrival + INTERVAL 45 MINUTE GROUP BY ALL
)
SELECT monthid, airport, hub, min(arrival) AS earliest_arrival
FROM reached JOIN busiest ON airport <> hub GROUP BY ALL
"""
