"""The headline analytics over typed telemetry, for stored history.

vehicle_distribution   vehicles per cell, each at its latest position per window
delay_distribution     nearest-rank delay percentiles per cell
flow_direction         most travelled edge out of each cell
final_stop_distribution vehicles per cell of their trip's final stop

All windows are [end - size, end) with ends on multiples of the slide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.functions.columns import delay_minutes
from fleetgrid.functions.geocell import DEFAULT_RESOLUTION, geocell
from fleetgrid.operators.trips import final_stop_cells, with_trip_key
from fleetgrid.operators.windows import latest_per_window, pane_start, window_ends_of_pane

VEHICLE_KEYS = ("operator", "number")


def flat_positions(positions: DataFrame) -> DataFrame:
    """Positions with the vehicle struct flattened to operator, number, vehicle_type."""
    return positions.select(
        "seq", "event_time",
        F.col("vehicle.operator").alias("operator"),
        F.col("vehicle.number").alias("number"),
        F.col("vehicle.type").alias("vehicle_type"),
        "route", "latitude", "longitude", "speed", "acceleration",
    )


def latest_positions(positions: DataFrame, size_s: int = 30, slide_s: int = 5) -> DataFrame:
    """Each vehicle's most recent position in every window it reported in."""
    flat = flat_positions(positions)
    return latest_per_window(flat, VEHICLE_KEYS, "event_time", "seq",
                             ["latitude", "longitude"], size_s, slide_s)


def vehicle_distribution(positions: DataFrame, size_s: int = 30, slide_s: int = 5,
                         resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """(window_end, geocell, vehicle_count): vehicles per cell, once each per window."""
    latest = latest_positions(positions, size_s, slide_s)
    return (latest.withColumn("geocell", geocell("latitude", "longitude", resolution))
            .groupBy("window_end", "geocell")
            .agg(F.count(F.lit(1)).alias("vehicle_count")))


def nearest_rank(sorted_counts: Column, total: Column, percent: int) -> Column:
    """Value at position ceil(percent * n / 100) of a sorted (value, n) histogram."""
    rank = F.floor((total * percent + 99) / 100)
    init = F.struct(F.lit(0).cast("long").alias("c"), F.lit(None).cast("long").alias("v"))
    return F.aggregate(
        sorted_counts, init,
        lambda acc, x: F.struct(
            (acc["c"] + x["n"]).alias("c"),
            F.when(acc["v"].isNull() & (acc["c"] + x["n"] >= rank), x["value"]).otherwise(acc["v"]).alias("v")),
        lambda acc: acc["v"])


def nearest_ranks(df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Per group: `rows`, `values` (those not null) and the value at position ceil(percent * values / 100) as p50 and so on.

    Equal values are counted first and the counts added up in order, so no group is
    gathered into an array and a large group costs its distinct values only.
    """
    group = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_valued", F.when(F.col(value).isNotNull(), F.col("_n")).otherwise(0))
    ranked = counts.withColumn("_rank", F.sum("_valued").over(group.orderBy(value))) \
        .withColumn("_total", F.sum("_valued").over(group))
    return ranked.groupBy(*keys).agg(
        F.sum("_n").alias("rows"), F.sum("_valued").alias("values"),
        *[F.min(F.when(F.col("_rank") * 100 >= F.col("_total") * p, F.col(value))).alias(f"p{p}") for p in percents])


def windowed_percentiles(df: DataFrame, key: str, ts: str, value: str, size_s: int, slide_s: int,
                         percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of an integer `value` per (window_end, key).

    Counts per (pane, key, value) are built first, then expanded to the windows
    holding each pane; each window keeps one small histogram per key.
    """
    hist = (df.withColumn("_pane", pane_start(F.col(ts), slide_s))
            .groupBy("_pane", key, value).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("window_end", F.explode(window_ends_of_pane(F.col("_pane"), size_s, slide_s)))
            .groupBy("window_end", key, value).agg(F.sum("_n").alias("_n")))
    grouped = hist.groupBy("window_end", key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("value"), F.col("_n").alias("n")))).alias("_h"),
        F.sum("_n").alias("_total"))
    return grouped.select("window_end", key, *[
        nearest_rank(F.col("_h"), F.col("_total"), p).alias(f"p{p}") for p in percents])


def arrival_delays(arrivals: DataFrame) -> DataFrame:
    """(seq, delay_minutes) once per arrival; null delay without a schedule."""
    return (arrivals.dropDuplicates(["seq"])
            .select("seq", delay_minutes("event_time", "scheduled_arrival").alias("delay_minutes")))


def delay_distribution(arrivals: DataFrame, size_s: int = 300, slide_s: int = 5,
                       resolution: int = DEFAULT_RESOLUTION, dedupe: bool = True) -> DataFrame:
    """(window_end, geocell, p50, p90, p99) of arrival delays in minutes."""
    rows = arrivals.filter(F.col("scheduled_arrival").isNotNull())
    if dedupe:
        rows = rows.dropDuplicates(["seq"])
    rows = rows.select(
        "event_time",
        geocell("latitude", "longitude", resolution).alias("geocell"),
        delay_minutes("event_time", "scheduled_arrival").alias("delay"))
    return windowed_percentiles(rows, "geocell", "event_time", "delay", size_s, slide_s)


def flow_direction(transitions: DataFrame, size_s: int = 300, slide_s: int = 5) -> DataFrame:
    """(window_end, from_cell, to_cell, transition_count): per origin cell the edge
    most transitions take in the window; ties go to the smallest to_cell."""
    edges = (transitions.withColumn("_pane", pane_start(F.col("event_time"), slide_s))
             .groupBy("_pane", "from_cell", "to_cell").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("window_end", F.explode(window_ends_of_pane(F.col("_pane"), size_s, slide_s)))
             .groupBy("window_end", "from_cell", "to_cell").agg(F.sum("_n").alias("_n")))
    best = edges.groupBy("window_end", "from_cell").agg(
        F.max_by(F.struct("to_cell", "_n"), F.struct(F.col("_n"), -F.col("to_cell"))).alias("_best"))
    return best.select("window_end", "from_cell", F.col("_best.to_cell").alias("to_cell"),
                       F.col("_best._n").cast("long").alias("transition_count"))


def final_stop_distribution(positions: DataFrame, trips: DataFrame, size_s: int = 300, slide_s: int = 5,
                            resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """(window_end, geocell, vehicle_count): vehicles per cell of their trip's final stop.

    Each vehicle counts once per window, at its latest position; its trip key is
    taken at the window's last instant (end - 1 ms) in local time.
    """
    flat = flat_positions(positions)
    latest = latest_per_window(flat, VEHICLE_KEYS, "event_time", "seq", ["route"], size_s, slide_s)
    keyed = with_trip_key(latest, F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND"))
    stops = final_stop_cells(trips, resolution)
    joined = keyed.join(stops, on=["route_id", "direction", "operating_day", "departure_seconds"], how="inner")
    return joined.groupBy("window_end", "geocell").agg(F.count(F.lit(1)).alias("vehicle_count"))
