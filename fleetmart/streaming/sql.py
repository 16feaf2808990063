"""DuckDB reference queries for each streaming job's final output, over views of the source tables.

The queries share no code with the jobs and are not designed to scale. Tests compare their results.
"""

from fleetmart.quality.sql import AIRPORTS_MATCH_ID, WELL_FORMED_ID
from fleetmart.star.sql import (
    DAILY_MEASURES_UNROUNDED,
    LOGBOOK_REPORTING_FACT,
    STORED_MEASURES,
)

STREAM_DAILY_UTILIZATION = f"""
SELECT aircraftid, timeid, {STORED_MEASURES} FROM ({DAILY_MEASURES_UNROUNDED})
"""

STREAM_LOGBOOK_COUNTS = f"""
WITH technicallogbookorders AS (SELECT DISTINCT * FROM main.technicallogbookorders)
FROM ({LOGBOOK_REPORTING_FACT})
"""

STREAM_UNIQUE_FLIGHTS = """
SELECT flightid, src_seq, aircraftregistration, scheduleddeparture, actualarrival, delaycode,
       count(*) OVER (PARTITION BY flightid) - 1 AS removed
FROM flights QUALIFY row_number() OVER (PARTITION BY flightid ORDER BY src_seq) = 1
"""

STREAM_AIRCRAFT_POSITION = """
SELECT aircraftregistration AS aircraftid, arrivalairport AS airport, actualarrival AS landed_at,
       flightid
FROM flights
WHERE aircraftid IS NOT NULL AND airport IS NOT NULL AND landed_at IS NOT NULL
  AND cancelled IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY aircraftid ORDER BY landed_at DESC, src_seq DESC) = 1
"""

STREAM_AIRPORT_DELAY_WINDOWS = """
SELECT departureairport, window_start, count(*) AS planned,
       count(*) FILTER (cancelled OR delaycode IS NOT NULL) AS disrupted,
       disrupted >= 3 AND 2 * disrupted >= planned AS alert
FROM (
    SELECT *, date_trunc('hour', scheduleddeparture) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM flights WHERE departureairport IS NOT NULL AND scheduleddeparture IS NOT NULL
) GROUP BY departureairport, window_start
"""

STREAM_FLIGHT_QUARANTINE = f"""
SELECT src_seq, flightid, CASE
    WHEN NOT {WELL_FORMED_ID} THEN 'BR12'
    WHEN scheduledarrival <= scheduleddeparture THEN 'BR13'
    WHEN (actualdeparture IS NULL OR actualarrival IS NULL) AND cancelled IS NOT TRUE THEN 'BR18a'
    WHEN actualarrival <= actualdeparture THEN 'BR18b'
    WHEN scheduledarrival > scheduleddeparture + INTERVAL 24 HOUR THEN 'BR14'
    WHEN NOT {AIRPORTS_MATCH_ID} THEN 'BR17'
END AS failed_rule
FROM flights WHERE failed_rule IS NOT NULL
"""

STREAM_INTERRUPTION_MATCH = """
SELECT i.src_seq, i.flightid, count(DISTINCT f.src_seq) AS matches,
       CASE WHEN matches = 0 THEN 'unmatched' WHEN count(f.delaycode) > 0 THEN 'delayed'
            ELSE 'not_delayed' END AS status
FROM operationinterruption i LEFT JOIN flights f ON i.flightid = f.flightid
AND f.recordedat BETWEEN i.recordedat - INTERVAL 48 HOUR AND i.recordedat + INTERVAL 48 HOUR
GROUP BY i.src_seq, i.flightid
"""
