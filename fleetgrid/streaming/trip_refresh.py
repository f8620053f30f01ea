"""The trip dimension as a stream job: it grows by the trips that vehicles report and asks for each only once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.operators.trips import TRIP_KEY, Resolver, refresh_trips, table_resolver
from fleetgrid.sources.tables import read_table, stream_table
from fleetgrid.streaming.runner import job_folder


def run_trip_refresh(spark: SparkSession, positions: DataFrame, folder: str, resolver: Resolver) -> DataFrame:
    """Refresh the dimension with the available positions of a stream; returns all its states by batch_id.

    Each micro-batch writes the next state from the one before it, so a repeated batch
    gives the same state, and a restart goes on from the last one.
    """
    states = os.path.join(folder, "trips")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        known = spark.read.parquet(os.path.join(states, f"batch_id={batch_id - 1}")) if batch_id else None
        refresh_trips(batch, known, resolver).write.mode("overwrite").parquet(os.path.join(states, f"batch_id={batch_id}"))

    query = (positions.writeStream.foreachBatch(refresh).option("checkpointLocation", os.path.join(folder, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(states)


def trip_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: per micro-batch, the trips that positions used, whether each was looked up or remembered, and its final stop."""
    states = run_trip_refresh(spark, stream_table(spark, base_dir, "vehicle_positions"),
                              job_folder(spark, "trip_refresh", os.path.abspath(base_dir)),
                              table_resolver(read_table(spark, base_dir, "trip_stops")))
    return states.filter("uses > 0").select(F.col("batch_id").cast("long").alias("batch_id"), *TRIP_KEY, "uses", "looked_up", "found",
                                            "final_lat", "final_lon", "last_use")
