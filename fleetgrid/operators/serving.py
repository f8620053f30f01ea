"""Serving forms of the analytics for the live map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.geocell import cell_hex, directed_edge
from fleetgrid.operators.ordering import join_one


def significant_delays(delays: DataFrame) -> DataFrame:
    """Delay results worth showing: 90th percentile not negative."""
    return delays.filter(F.col("p90") >= 0)


def significant_flows(flows: DataFrame, min_count: int = 2) -> DataFrame:
    """Flow results worth showing: edges traversed more than `min_count` times."""
    return flows.filter(F.col("transition_count") > min_count)


def delay_view(delays: DataFrame) -> DataFrame:
    return delays.select(F.unix_millis("window_end").alias("timestamp"), cell_hex("geocell").alias("geocell"),
                         "p50", "p90", "p99")


def vehicle_view(counts: DataFrame) -> DataFrame:
    return counts.select(F.unix_millis("window_end").alias("timestamp"), cell_hex("geocell").alias("geocell"),
                         F.col("vehicle_count").alias("count"))


def flow_view(flows: DataFrame) -> DataFrame:
    return flows.select(F.unix_millis("window_end").alias("timestamp"),
                        cell_hex(directed_edge("from_cell", "to_cell")).alias("edge"),
                        F.col("transition_count").alias("count"))


def emergency_stop_view(stops: DataFrame) -> DataFrame:
    return stops.select("stop_seq", F.unix_millis("event_time").alias("timestamp"), "latitude", "longitude",
                        "speed_diff", F.col("max_deceleration").alias("max_dec"),
                        F.lower("vehicle_type").alias("vehicle_type"))


def rows_on_show(rows: DataFrame, size_s: int, ts: str = "event_time", ttl_s: int = 10) -> DataFrame:
    """The rows that windows still on the live map can hold, found from the newest event time.

    The bound is a constant, so it reaches the table scan and older files are skipped.
    """
    newest = rows.agg(F.max(F.unix_micros(ts))).first()[0]
    if newest is None:
        return rows
    return rows.filter(F.col(ts) > F.timestamp_micros(F.lit(newest - (size_s + ttl_s) * 1_000_000)))


def live_view(results: DataFrame, key: str, ts: str = "window_end", ttl_s: int = 10) -> DataFrame:
    """Latest result per key as of the newest result, without entries older than `ttl_s`."""
    as_of = results.agg(F.max(ts).alias("_as_of"))
    latest = results.groupBy(key).agg(F.max_by(F.struct(*[c for c in results.columns if c != key]), F.col(ts)).alias("r"))
    cols = [F.col(f"r.{c}").alias(c) for c in results.columns if c != key]
    return (join_one(latest, as_of)
            .filter(F.col(f"r.{ts}") > F.col("_as_of") - F.make_dt_interval(secs=F.lit(ttl_s)))
            .select(key, *cols))


def layer_extent(view: DataFrame, layer: str, metric: str, ts: str = "window_end") -> DataFrame:
    """Colour-scale domain of a map layer: min and max metric and the latest time shown."""
    return view.agg(F.lit(layer).alias("layer"), F.lit(metric).alias("metric"),
                    F.min(metric).cast("double").alias("min_value"), F.max(metric).cast("double").alias("max_value"),
                    F.max(ts).alias("latest_time"), F.count(F.lit(1)).alias("entries"))


def edge_geometry(flows: DataFrame) -> DataFrame:
    """Flow results with the two end points (cell centres) of each edge."""
    from fleetgrid.functions.geocell import cell_centre
    return flows.withColumn("from_centre", cell_centre("from_cell")).withColumn("to_centre", cell_centre("to_cell"))
