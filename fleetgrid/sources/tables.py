"""Declared schemas of the telemetry tables and their readers.

Schemas are never inferred: a reader states every column, so a file with a
drifting schema fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VEHICLE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("operator", T.IntegerType()),
    T.StructField("number", T.IntegerType()),
])

ROUTE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("direction", T.BooleanType()),
    T.StructField("operating_day", T.StringType()),
    T.StructField("departure_time", T.StringType()),
])

VEHICLE_POSITIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("vehicle", VEHICLE),
    T.StructField("route", ROUTE),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("speed", T.FloatType()),
    T.StructField("acceleration", T.FloatType()),
])

STOP_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("vehicle", VEHICLE),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("stop", T.IntegerType()),
    T.StructField("scheduled_arrival", T.TimestampType()),
    T.StructField("scheduled_departure", T.TimestampType()),
])

TRIP_STOPS = T.StructType([
    T.StructField("route_id", T.StringType()),
    T.StructField("direction", T.IntegerType()),
    T.StructField("operating_day", T.DateType()),
    T.StructField("departure_seconds", T.IntegerType()),
    T.StructField("stops", T.ArrayType(T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]))),
])

RECORDINGS = T.StructType([
    T.StructField("recording_id", T.StringType()),
    T.StructField("broker", T.StringType()),
    T.StructField("topics", T.StringType()),
    T.StructField("start_time", T.StringType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("recording_id", T.StringType()),
    T.StructField("offset_s", T.DoubleType()),
    T.StructField("topic", T.StringType()),
    T.StructField("qos", T.IntegerType()),
    T.StructField("retain", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

RIDE_ORDERS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("destination", T.StringType()),
])

PROBE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("geocell", T.LongType()),
    T.StructField("received_ms", T.LongType()),
    T.StructField("handled_ms", T.LongType()),
])

SCHEMAS = {
    "vehicle_positions": VEHICLE_POSITIONS,
    "stop_arrivals": STOP_EVENTS,
    "stop_departures": STOP_EVENTS,
    "trip_stops": TRIP_STOPS,
    "recordings": RECORDINGS,
    "feed_messages": FEED_MESSAGES,
    "ride_orders": RIDE_ORDERS,
    "probe_log": PROBE_LOG,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one telemetry table from `base_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Asks the path's own file system, which may be remote."""
    context = spark.sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a streaming source of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    # a table stored as one file: watch its folder for that file name
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
