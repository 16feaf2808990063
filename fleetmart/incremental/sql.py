"""Reference DuckDB queries for the incremental jobs, run over views of the source tables.

The queries share no code with the jobs and are not designed to scale. Tests compare their results.
"""

from fleetmart.star.sql import (
    AIRCRAFT_UTILIZATION_FACT,
    SOURCES_BEFORE_CUTOFF,
    FAILED_UTILIZATION_KEY,
    LOGBOOK_REPORTING_FACT,
    STORED_MEASURES,
    UTILIZATION_KEY_REJECTS,
)

INCREMENTAL_EXTRACT = """
SELECT CASE WHEN recordedat < '2023-12-01' THEN 1 WHEN recordedat < '2024-02-01' THEN 2 ELSE 3 END
           AS run_no,
       strftime(scheduleddeparture, '%Y-%m') AS monthid, count(*) AS row_count,
       max(recordedat) AS last_recordedat
FROM flights GROUP BY ALL
"""

FLIGHTS_LATEST_UPSERT = """
SELECT flightid, * EXCLUDE (flightid, recordedat) FROM flights WHERE flightid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flightid ORDER BY src_seq DESC) = 1
"""

STAGING_SCHEMA_UPDATE = """
SELECT * REPLACE (if(recordedat < '2024-02-01', NULL, airport) AS airport,
                  if(recordedat < '2024-02-01', NULL, mel) AS mel)
FROM maintenanceevents
"""

UTILIZATION_INCREMENTAL_MERGE = f"""
SELECT a.*, CASE WHEN b.timeid IS NULL THEN 'inserted' WHEN a = b THEN 'unchanged'
                 ELSE 'updated' END AS merge_action
FROM ({AIRCRAFT_UTILIZATION_FACT}) a
LEFT JOIN ({SOURCES_BEFORE_CUTOFF} FROM ({AIRCRAFT_UTILIZATION_FACT})) b
ON a.aircraftid = b.aircraftid AND a.timeid = b.timeid
"""

LOGBOOK_MONTH_BACKFILL = f"""
SELECT *, TRUE AS rebuilt FROM ({LOGBOOK_REPORTING_FACT}) WHERE monthid IN ('2024-01', '2024-02')
UNION ALL
SELECT *, FALSE FROM ({SOURCES_BEFORE_CUTOFF} FROM ({LOGBOOK_REPORTING_FACT}))
WHERE monthid NOT IN ('2024-01', '2024-02')
"""

REPLAY_REJECTED_FACTS = f"""
SELECT aircraftid, timeid, r.failed_key AS first_failed_key,
       {FAILED_UTILIZATION_KEY} AS failed_key, {STORED_MEASURES}
FROM ({SOURCES_BEFORE_CUTOFF} FROM ({UTILIZATION_KEY_REJECTS})) r
"""
