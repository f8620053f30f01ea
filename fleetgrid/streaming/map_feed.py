"""The live map's feed: results of five running analyses as JSON messages, one topic each."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.operators import serving
from fleetgrid.sources.tables import read_table, stream_table
from fleetgrid.streaming import jobs
from fleetgrid.streaming.keyed import await_all, run_windows
from fleetgrid.streaming.runner import BatchContext, job_folder, run_gated

MESSAGE = ("topic string, timestamp bigint, place string, count bigint, p50 bigint, p90 bigint, p99 bigint, "
           "veh_type string, lat float, lon float, max_dec float, speed_diff float")


def stop_view(stops: DataFrame) -> DataFrame:
    return serving.emergency_stop_view(stops).select(
        "timestamp", F.col("stop_seq").cast("string").alias("place"), F.col("vehicle_type").alias("veh_type"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "max_dec", "speed_diff")


@dataclass(frozen=True)
class Layer:
    """A topic of the map, the analysis behind it and how its results read there."""

    topic: str
    job: str  # a name in jobs.LIVE_JOBS
    view: Callable[[DataFrame], DataFrame]
    place: str | None  # the message's name for the place


LAYERS = [
    Layer("analytics.vehicle-distribution", "vehicle-distribution", serving.vehicle_view, "geocell"),
    Layer("analytics.delay-distribution", "delay-distribution", serving.delay_view, "geocell"),
    Layer("analytics.flow-direction", "flow-direction", serving.flow_view, "edge"),
    Layer("analytics.final-stop-distribution", "final-stop-distribution", serving.vehicle_view, "geocell"),
    Layer("analytics.emergency-stop-detection-streaming", "emergency-stop-streaming", stop_view, None),
]


def map_rows(layer: Layer, results: DataFrame) -> DataFrame:
    """Results as rows of MESSAGE; columns that the topic has no value for are null."""
    rows = layer.view(results).withColumn("topic", F.lit(layer.topic))
    if layer.place:
        rows = rows.withColumnRenamed(layer.place, "place")
    fields = [field.strip().split() for field in MESSAGE.split(",")]
    return rows.select(*[(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in fields])


def map_messages(layer: Layer, results: DataFrame) -> DataFrame:
    """topic and value: the JSON message {timestamp, data} of every result."""
    rows = map_rows(layer, results)
    place = [F.col("place").alias(layer.place)] if layer.place else []
    data = F.struct(*place, *[c for c in rows.columns if c not in ("topic", "timestamp", "place")])  # nulls are left out below
    return rows.select("topic", F.to_json(F.struct("timestamp", data.alias("data"))).alias("value"))


def message_writer(layer: Layer, folder: str) -> Callable[[int, DataFrame], None]:
    """Writes the messages of a batch's new results, in place of what the batch wrote before."""
    def write(batch_id: int, results: DataFrame) -> None:
        map_messages(layer, results).select("value").write.mode("overwrite").text(
            os.path.join(folder, f"topic={layer.topic}", f"batch_id={batch_id}"))
    return write


def new_results(ctx: BatchContext, results: DataFrame) -> DataFrame:
    """What a batch found or changed of the windows that it computed again."""
    before = ctx.previous_results(["window_end"])
    return results if before is None else results.join(before.select(*results.columns), results.columns, "left_anti")


def message_folder(spark: SparkSession, base_dir: str) -> str:
    return os.path.join(job_folder(spark, "map_feed", os.path.abspath(base_dir)), "messages")


def layer_folder(spark: SparkSession, base_dir: str, layer: Layer) -> str:
    return job_folder(spark, f"map_feed/{layer.job}", os.path.abspath(base_dir))


def start_map_feed(spark: SparkSession, base_dir: str, every_s: int | None = 5, max_files_per_trigger: int | None = 1) -> list:
    """Start the five analyses together, all writing messages; without `every_s` each ends with the available input.

    Each has its own checkpoint under the feed's job folder, so a restart goes on where it stopped. Those on positions
    stand behind one gate.
    """
    trip_table = read_table(spark, base_dir, "trip_stops")
    gate = jobs.positions_gate(spark, base_dir, job_folder(spark, "map_feed/positions", os.path.abspath(base_dir)), every_s, max_files_per_trigger)
    queries = []
    for layer in LAYERS:
        write = message_writer(layer, message_folder(spark, base_dir))
        folder = layer_folder(spark, base_dir, layer)
        if layer.job in jobs.KEYED_JOBS:
            queries.append(jobs.KEYED_JOBS[layer.job][1](spark, gate, folder, every_s=every_s, publish=write))
            continue
        table, _, make_step = jobs.WINDOW_JOBS[layer.job]

        def publish(ctx: BatchContext, results: DataFrame, write=write) -> None:
            write(ctx.batch_id, new_results(ctx, results))
        if table == "vehicle_positions":
            queries.append(run_windows(spark, gate, folder, make_step(trip_table), publish))
        else:
            queries.append(run_gated(spark, stream_table(spark, base_dir, table, max_files_per_trigger), folder, make_step(trip_table),
                                     wait=False, every_s=every_s, publish=publish))
    return queries


def layer_results(spark: SparkSession, base_dir: str, layer: Layer) -> DataFrame:
    return jobs.live_results(spark, layer_folder(spark, base_dir, layer), layer.job)


def map_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: the five analyses run together to the end of the input; returns their final results as the map's rows."""
    await_all(start_map_feed(spark, base_dir, every_s=None, max_files_per_trigger=None))
    return reduce(DataFrame.unionByName, [map_rows(layer, layer_results(spark, base_dir, layer)) for layer in LAYERS])
