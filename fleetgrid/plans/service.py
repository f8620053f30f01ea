"""Jobs on how the timetable was served, over the stored topics and the trip dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgrid.operators import service
from fleetgrid.plans.telemetry import TRIP_KEYS_SQL
from fleetgrid.sources.tables import read_table


def operated_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which scheduled trips were run, by how many vehicles and when."""
    return service.operated_trips(read_table(spark, base_dir, "vehicle_positions"), read_table(spark, base_dir, "trip_stops"))


def route_punctuality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late vehicles reach their stops per route, direction and operating day."""
    return service.route_punctuality(read_table(spark, base_dir, "stop_arrivals"), read_table(spark, base_dir, "vehicle_positions"))


def stop_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long vehicles stand at each stop."""
    return service.stop_dwell_times(read_table(spark, base_dir, "stop_arrivals"), read_table(spark, base_dir, "stop_departures"))


# Reference SQL (DuckDB dialect) over the same tables, stating what a query returns.

OPERATED_TRIPS_SQL = f"""
WITH keys AS ({TRIP_KEYS_SQL}),
seen AS (
  SELECT DISTINCT k.*, p.event_time, p.vehicle.operator AS operator, p.vehicle.number AS number
  FROM keys k JOIN vehicle_positions p USING (seq)
  WHERE p.vehicle.operator <> 42000 AND p.vehicle.number IS NOT NULL
)
SELECT t.*, count(DISTINCT (s.operator, s.number)) FILTER (WHERE s.seq IS NOT NULL) AS vehicle_count,
       min(s.event_time) AS first_seen, max(s.event_time) AS last_seen
FROM (SELECT DISTINCT route_id, direction, operating_day, departure_seconds FROM trip_stops) t
LEFT JOIN seen s USING (route_id, direction, operating_day, departure_seconds)
GROUP BY ALL
"""

ROUTE_PUNCTUALITY_SQL = """
WITH p AS (
  SELECT vehicle.operator AS operator, vehicle.number AS number, event_time, arg_max(route, seq) AS route
  FROM vehicle_positions
  WHERE route.id IS NOT NULL AND route.direction IS NOT NULL AND route.operating_day IS NOT NULL
  GROUP BY ALL
), a AS (
  SELECT DISTINCT seq, vehicle.operator AS operator, vehicle.number AS number, event_time,
         CAST(trunc((epoch_ms(date_trunc('minute', event_time)) - epoch_ms(scheduled_arrival)) / 60000.0) AS BIGINT) AS delay
  FROM stop_arrivals
  WHERE scheduled_arrival IS NOT NULL AND vehicle.operator <> 42000 AND vehicle.number IS NOT NULL
), d AS (
  SELECT p.route.id AS route_id, CAST(p.route.direction AS INTEGER) AS direction, p.route.operating_day AS operating_day,
         list_sort(list(a.delay)) AS delays
  FROM a ASOF JOIN p ON a.operator = p.operator AND a.number = p.number AND a.event_time >= p.event_time
  GROUP BY ALL
)
SELECT route_id, direction, operating_day, len(delays) AS arrival_count, delays[(len(delays) * 50 + 99) // 100] AS p50,
       delays[(len(delays) * 90 + 99) // 100] AS p90, delays[(len(delays) * 99 + 99) // 100] AS p99
FROM d
"""

STOP_DWELL_TIMES_SQL = """
WITH a AS (
  SELECT DISTINCT seq, vehicle.operator AS operator, vehicle.number AS number, event_time, stop
  FROM stop_arrivals WHERE vehicle.operator <> 42000 AND vehicle.number IS NOT NULL
), n AS (
  SELECT *, lead(event_time) OVER (PARTITION BY operator, number ORDER BY event_time, seq) AS next_time FROM a
), v AS (
  SELECT n.seq, n.stop, (min(epoch_us(d.event_time)) - epoch_us(n.event_time)) // 1000 AS dwell
  FROM n LEFT JOIN stop_departures d
    ON d.vehicle.operator = n.operator AND d.vehicle.number = n.number AND d.stop = n.stop
   AND d.event_time >= n.event_time AND (n.next_time IS NULL OR d.event_time < n.next_time)
  GROUP BY n.seq, n.stop, n.event_time
), s AS (
  SELECT stop, count(*) AS arrival_count, count(dwell) AS visit_count,
         list_sort(list(dwell) FILTER (WHERE dwell IS NOT NULL)) AS dwells
  FROM v GROUP BY stop
)
SELECT stop, arrival_count, visit_count, dwells[(visit_count * 50 + 99) // 100] AS p50_ms,
       dwells[(visit_count * 90 + 99) // 100] AS p90_ms, dwells[(visit_count * 99 + 99) // 100] AS p99_ms
FROM s
"""
