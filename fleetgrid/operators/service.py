"""How the timetable was served: trips run, punctuality per route and time spent at stops.

Latency probes and rows that name no vehicle are left out. Repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.columns import delay_minutes, vehicle_id
from fleetgrid.operators.analytics import nearest_ranks
from fleetgrid.operators.probes import PROBE_OPERATOR
from fleetgrid.operators.sequences import DEFAULT_CHUNK_S, carry_forward, time_chunk
from fleetgrid.operators.trips import TRIP_KEY, with_trip_key


def in_service(rows: DataFrame) -> DataFrame:
    """Rows of named vehicles that are not probes, with the packed `vehicle_id`."""
    return rows.filter((F.col("vehicle.operator") != PROBE_OPERATOR) & F.col("vehicle.number").isNotNull()) \
        .withColumn("vehicle_id", vehicle_id())


def with_latest(rows: DataFrame, earlier: DataFrame, value: str, out: str) -> DataFrame:
    """Both tables' rows, each with the vehicle's latest `value` of `earlier` at or before it as `out`.

    Both have vehicle_id, event_time and seq; at equal times the rows of `earlier` come first.
    """
    both = earlier.withColumn("_later", F.lit(0)).unionByName(rows.withColumn("_later", F.lit(1)), allowMissingColumns=True)
    ordered = both.withColumn("_at", F.struct("event_time", "_later", "seq")) \
        .withColumn("_chunk", time_chunk("event_time", DEFAULT_CHUNK_S))
    return carry_forward(ordered, ["vehicle_id"], "_chunk", "_at", value, out).drop("_at", "_chunk")


def operated_trips(positions: DataFrame, trips: DataFrame) -> DataFrame:
    """Every scheduled trip with the vehicles seen on it and when; trips that nobody ran have a count of 0."""
    per_vehicle = with_trip_key(in_service(positions), "event_time").groupBy(*TRIP_KEY, "vehicle_id") \
        .agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
    run = per_vehicle.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).alias("vehicle_count"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return trips.select(*TRIP_KEY).distinct().join(run, TRIP_KEY, "left").fillna(0, ["vehicle_count"])


def route_punctuality(arrivals: DataFrame, positions: DataFrame) -> DataFrame:
    """Arrivals and their delay percentiles in minutes per route, direction and operating day.

    An arrival belongs to the route that its vehicle last reported, however long ago.
    """
    reported = in_service(positions).filter(
        F.col("route.id").isNotNull() & F.col("route.direction").isNotNull() & F.col("route.operating_day").isNotNull()) \
        .select("vehicle_id", "event_time", "seq", F.struct(
            F.col("route.id").alias("route_id"), F.col("route.direction").cast("int").alias("direction"),
            F.col("route.operating_day")).alias("reported"))
    late = in_service(arrivals).filter(F.col("scheduled_arrival").isNotNull()).dropDuplicates(["seq"]) \
        .select("vehicle_id", "event_time", "seq", delay_minutes().alias("delay"))
    known = with_latest(late, reported, "reported", "service").filter(F.col("delay").isNotNull() & F.col("service").isNotNull())
    return nearest_ranks(known.select("service.*", "delay"), ["route_id", "direction", "operating_day"], "delay") \
        .withColumnRenamed("rows", "arrival_count").drop("values")


def stop_dwell_times(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Arrivals per stop, those followed by a departure, and percentiles of the milliseconds between the two.

    A departure ends the vehicle's latest arrival if that was at the same stop; the first such departure counts.
    """
    columns = ["vehicle_id", "event_time", "seq", "stop"]
    came = in_service(arrivals).dropDuplicates(["seq"]).select(*columns, F.struct("seq", "stop", "event_time").alias("arrival"))
    events = with_latest(in_service(departures).select(*columns), came, "arrival", "visit")
    visits = events.filter(F.col("stop") == F.col("visit.stop")).groupBy("visit") \
        .agg(F.min(F.when(F.col("_later") == 1, F.unix_micros("event_time"))).alias("left"))
    dwell = F.floor((F.col("left") - F.unix_micros("visit.event_time")) / 1000)
    return nearest_ranks(visits.select("visit.stop", dwell.alias("dwell")), ["stop"], "dwell").select(
        "stop", F.col("rows").alias("arrival_count"), F.col("values").alias("visit_count"),
        *[F.col(f"p{p}").alias(f"p{p}_ms") for p in (50, 90, 99)])
