"""Jobs over the typed telemetry topics: positions, arrivals and the trip dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.functions.columns import vehicle_id
from fleetgrid.functions.geocell import DEFAULT_RESOLUTION, cell_boundary, cell_centre, cell_neighbours, geocell
from fleetgrid.operators import analytics, patterns, transitions, trips
from fleetgrid.operators.ordering import dealt
from fleetgrid.sources.tables import read_table


def _positions(spark, base_dir):
    return read_table(spark, base_dir, "vehicle_positions")


def vehicle_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per cell in 30 s windows sliding by 5 s, each at its latest position."""
    return analytics.vehicle_distribution(_positions(spark, base_dir))


def latest_position_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vehicle's latest position in every 30 s window sliding by 5 s."""
    return analytics.latest_positions(_positions(spark, base_dir)).select(
        "window_end", "operator", "number", "seq", "event_time", "latitude", "longitude")


def delay_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-rank p50/p90/p99 arrival delay (minutes) per cell, 5 min windows by 5 s."""
    return analytics.delay_distribution(read_table(spark, base_dir, "stop_arrivals"))


def flow_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per origin cell and 5 min window by 5 s, the neighbour most moves reach."""
    return analytics.flow_direction(transitions.cell_transitions(_positions(spark, base_dir)))


def final_stop_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per final-stop cell of their trips, 5 min windows sliding by 5 s."""
    return analytics.final_stop_distribution(_positions(spark, base_dir), read_table(spark, base_dir, "trip_stops"))


def vehicle_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """One packed 64-bit id per vehicle (operator high, unsigned number low)."""
    p = _positions(spark, base_dir).select(F.col("vehicle.operator").alias("operator"),
                                           F.col("vehicle.number").alias("number")).distinct()
    return p.withColumn("vehicle_id", vehicle_id("operator", "number"))


def position_geocells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolution-9 hexagon cell of every distinct position."""
    return _positions(spark, base_dir).dropDuplicates(["seq"]).select(
        "seq", geocell("latitude", "longitude", DEFAULT_RESOLUTION).alias("geocell"))


def cell_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every move of a vehicle into an adjacent cell."""
    return transitions.cell_transitions(_positions(spark, base_dir))


def transition_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid distance of every cell change between consecutive positions."""
    return transitions.transition_distances(_positions(spark, base_dir))


def cell_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre and boundary of every cell holding a position."""
    cells = _positions(spark, base_dir).select(geocell("latitude", "longitude").alias("geocell")).distinct()
    return cells.select("geocell", cell_centre("geocell").alias("_c"), cell_boundary("geocell").alias("boundary")) \
        .select("geocell", F.col("_c.lat").alias("centre_lat"), F.col("_c.lon").alias("centre_lon"), "boundary")


def ring_vehicle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vehicles and positions in each cell or an adjacent one.

    Positions are first counted per cell and vehicle, so a ring copies those counts
    and no positions. Each distinct cell's ring is computed once and joined back.
    """
    rows = _positions(spark, base_dir).select(
        geocell("latitude", "longitude").alias("geocell"),
        F.col("vehicle.operator").alias("operator"), F.col("vehicle.number").alias("number"), "seq") \
        .groupBy("geocell", "operator", "number").agg(F.count_distinct("seq").alias("positions"))
    rings = (rows.select("geocell").distinct()
             .select("geocell", F.explode(F.array_union(F.array("geocell"), cell_neighbours("geocell"))).alias("ring_cell")))
    spread = rows.join(rings, on="geocell")
    return spread.groupBy("ring_cell").agg(
        F.count_distinct("operator", "number").alias("vehicle_count"),
        F.sum("positions").alias("position_count"))


def arrival_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay in whole minutes of every distinct stop arrival."""
    return analytics.arrival_delays(read_table(spark, base_dir, "stop_arrivals"))


def trip_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip key of every distinct position at its own time (after-midnight rule)."""
    return trips.trip_keys(_positions(spark, base_dir))


def positions_with_final_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each position with its trip's final stop from the trip dimension."""
    return trips.positions_with_final_stop(_positions(spark, base_dir), read_table(spark, base_dir, "trip_stops"))


def trip_lookup_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trip keys and positions the trip dimension resolves or misses."""
    return trips.trip_lookup_coverage(_positions(spark, base_dir), read_table(spark, base_dir, "trip_stops"))


def emergency_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cruising vehicles braking to a stop within 10 s (rows between may be anything)."""
    return patterns.emergency_stops(_positions(spark, base_dir))


def emergency_stops_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strict pattern: every row between cruising and stopping brakes."""
    return patterns.emergency_stops(_positions(spark, base_dir), strict=True)


def late_row_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of 3 s tumbling windows accepted or too late under 4 s lateness."""
    from fleetgrid.operators.late import label_late_rows
    return label_late_rows(_positions(spark, base_dir)).select("seq", "window_start", "too_late")


def envelope_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions packed into the JSON topic envelope among other topics, then unpacked."""
    from fleetgrid.sources import envelope
    from fleetgrid.sources.tables import VEHICLE_POSITIONS
    positions, arrivals = [dealt(rows, rows.count(), "seq").dropDuplicates(["seq"])
                           for rows in (_positions(spark, base_dir), read_table(spark, base_dir, "stop_arrivals"))]
    log = envelope.pack(positions, "input.vehicle-position").unionByName(envelope.pack(arrivals, "input.arrival"))
    details = [f for f in VEHICLE_POSITIONS.fields if f.name not in ("seq", "event_time", "ingestion_time")]
    return envelope.unpack(log, "input.vehicle-position", T.StructType(details))


def trip_lookup_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups a trip cache with a 20 min idle expiry makes, one row per cache entry life.

    A key is looked up when first used or when unused for 20 minutes; each such
    life is a session window of the key's uses. Misses are remembered too.
    """
    return trips.cache_lookups(_positions(spark, base_dir), read_table(spark, base_dir, "trip_stops"))


# Reference SQL (DuckDB dialect) over the same tables, stating what a query returns.

VEHICLE_IDS_SQL = """
SELECT DISTINCT vehicle.operator AS operator, vehicle.number AS number,
       (CAST(vehicle.operator AS BIGINT) << 32) | (CAST(vehicle.number AS BIGINT) & 4294967295) AS vehicle_id
FROM vehicle_positions
"""

ARRIVAL_DELAYS_SQL = """
SELECT DISTINCT seq,
       CAST(trunc((epoch_ms(date_trunc('minute', event_time)) - epoch_ms(scheduled_arrival)) / 60000.0) AS BIGINT)
         AS delay_minutes
FROM stop_arrivals
"""

TRIP_KEYS_SQL = """
WITH p AS (
  SELECT DISTINCT seq, route, timezone('Europe/Helsinki', event_time) AS loc FROM vehicle_positions
), k AS (
  SELECT seq, route.id AS route_id, CASE WHEN route.direction THEN 1 ELSE 0 END AS direction,
         TRY_CAST(route.operating_day AS DATE) AS operating_day,
         CASE WHEN regexp_full_match(route.departure_time, '[0-9]{1,2}:[0-9]{2}')
              THEN CAST(split_part(route.departure_time, ':', 1) AS INTEGER) * 3600
                   + CAST(split_part(route.departure_time, ':', 2) AS INTEGER) * 60 END AS dep,
         CAST(loc AS DATE) AS local_day,
         (epoch_us(loc) - epoch_us(date_trunc('day', loc))) / 1e6 AS local_second
  FROM p
)
SELECT seq, route_id, direction, operating_day,
       CASE WHEN local_day <> operating_day AND dep < local_second THEN dep + 86400 ELSE dep END AS departure_seconds
FROM k
"""

FINAL_STOPS_SQL = """
SELECT DISTINCT route_id, direction, operating_day, departure_seconds,
       stops[len(stops)].lat AS final_lat, stops[len(stops)].lon AS final_lon
FROM trip_stops WHERE len(stops) > 0
"""

POSITIONS_WITH_FINAL_STOP_SQL = f"""
WITH keys AS ({TRIP_KEYS_SQL}), stops AS ({FINAL_STOPS_SQL})
SELECT k.seq, k.route_id, k.direction, k.operating_day, k.departure_seconds, s.final_lat, s.final_lon
FROM keys k JOIN stops s USING (route_id, direction, operating_day, departure_seconds)
"""

TRIP_LOOKUP_COVERAGE_SQL = f"""
WITH keys AS ({TRIP_KEYS_SQL}), stops AS ({FINAL_STOPS_SQL}),
per_key AS (
  SELECT k.route_id, k.direction, k.operating_day, k.departure_seconds, count(*) AS n,
         bool_or(s.route_id IS NOT NULL) AS hit
  FROM keys k LEFT JOIN stops s
    ON k.route_id = s.route_id AND k.direction = s.direction AND k.operating_day = s.operating_day
   AND k.departure_seconds = s.departure_seconds
  GROUP BY ALL
)
SELECT count(*) AS trip_keys, count(*) FILTER (WHERE hit) AS resolved_keys,
       count(*) FILTER (WHERE NOT hit) AS unresolved_keys,
       coalesce(sum(n) FILTER (WHERE hit), 0) AS resolved_positions,
       coalesce(sum(n) FILTER (WHERE NOT hit), 0) AS unresolved_positions
FROM per_key
"""

LATEST_POSITION_PER_WINDOW_SQL = """
WITH p AS (
  SELECT DISTINCT seq, event_time, vehicle.operator AS operator, vehicle.number AS number, latitude, longitude,
         epoch_us(event_time) AS us
  FROM vehicle_positions
), w AS (
  SELECT *, unnest(generate_series(us // 5000000 + 1, us // 5000000 + 6)) * 5000000 AS end_us FROM p
)
SELECT make_timestamp(end_us) AS window_end, operator, number, seq, event_time, latitude, longitude
FROM w
QUALIFY row_number() OVER (PARTITION BY end_us, operator, number ORDER BY us DESC, seq DESC) = 1
"""

LATE_ROW_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT seq, event_time FROM vehicle_positions),
m AS (
  SELECT seq, epoch_us(event_time) AS us,
         max(epoch_us(event_time)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM d
)
SELECT seq, make_timestamp((us // 3000000) * 3000000) AS window_start,
       coalesce((us // 3000000) * 3000000 + 3000000 - 1000 + 4000000 <= seen, false) AS too_late
FROM m
"""
