"""The live map's vehicle layer as a stream: the newest count of each cell, until it is 10 s old."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetgrid.streaming.jobs import vehicle_distribution_job
from fleetgrid.streaming.keyed import PARTITIONS, PROVIDER, ROCKSDB, settings
from fleetgrid.streaming.runner import job_folder

RESULTS = "window_end timestamp, geocell long, vehicle_count long, batch_id int"
CHANGES = "geocell long, window_us long, vehicle_count long"
TTL_S = 10


class NewestCount(StatefulProcessor):
    """Shows a cell's count when it is newer than the one on show; takes it off (null count) when the watermark reaches it.

    The watermark stays `TTL_S` behind the newest result, so it reaches a count when that is too old to be shown.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.shown = handle.getValueState("shown", "window_us long, batch_id int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        window_us, batch_id, count = max(max(zip(f["window_us"], f["batch_id"], f["vehicle_count"])) for f in rows)
        before = self.shown.get() if self.shown.exists() else None
        if before is not None:
            if (window_us, batch_id) <= tuple(before):
                return
            self.handle.deleteTimer(before[0] // 1000)
        self.shown.update((int(window_us), int(batch_id)))
        self.handle.registerTimer(int(window_us) // 1000)
        yield pd.DataFrame({"geocell": [key[0]], "window_us": [window_us], "vehicle_count": pd.array([count], "Int64")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        window_us = self.shown.get()[0]
        self.shown.clear()
        yield pd.DataFrame({"geocell": [key[0]], "window_us": [window_us], "vehicle_count": pd.array([None], "Int64")})

    def close(self) -> None:
        pass


def start_live_view(spark: SparkSession, results: str, folder: str, every_s: int | None = None):
    """Follow the results that a vehicle distribution job writes: to the end of what there is, or again `every_s` seconds for ever.

    Every micro-batch writes what it puts on show and takes off; a repeated one replaces its own changes.
    """
    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(os.path.join(folder, "changes", f"batch_id={batch_id}"))

    rows = (spark.readStream.schema(RESULTS).parquet(results).withWatermark("window_end", f"{TTL_S} seconds")
            .withColumn("window_us", F.unix_micros("window_end")))
    partitions = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    with settings(spark, {PROVIDER: ROCKSDB, PARTITIONS: str(partitions)}):
        writer = (rows.groupBy("geocell").transformWithStateInPandas(NewestCount(), CHANGES, "Update", "EventTime")
                  .writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", os.path.join(folder, "checkpoint")))
        writer = writer.trigger(availableNow=True) if every_s is None else writer.trigger(processingTime=f"{every_s} seconds")
        return writer.start()


def cells_on_show(changes: DataFrame) -> DataFrame:
    """(geocell, window_end, vehicle_count) of the cells on show after all changes."""
    # a count that is taken off in the micro-batch that brought it has the same time and is null
    last = F.max_by(F.struct("window_us", "vehicle_count"), F.struct("window_us", "batch_id", F.col("vehicle_count").isNull()))
    latest = changes.groupBy("geocell").agg(last.alias("last")).select("geocell", "last.*")
    newest = changes.agg(F.max("window_us")).first()[0] or 0
    return (latest.filter(F.col("vehicle_count").isNotNull() & (F.col("window_us") > newest - TTL_S * 1_000_000))
            .select("geocell", F.timestamp_micros("window_us").alias("window_end"), "vehicle_count"))


def live_vehicle_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: the vehicle counts on the live map after all positions there are. Without positions it is empty.

    A cell that a window loses when a late position makes the job compute it again stays on show until its count expires.
    """
    source = os.path.abspath(base_dir)
    counts = vehicle_distribution_job(spark, base_dir)
    if counts.isEmpty():
        return counts.select("geocell", "window_end", "vehicle_count")
    folder = job_folder(spark, "live_vehicle_view", source)
    start_live_view(spark, os.path.join(job_folder(spark, "vehicle_distribution", source), "results"), folder).awaitTermination()
    return cells_on_show(spark.read.parquet(os.path.join(folder, "changes")))
