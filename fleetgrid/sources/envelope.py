"""Topic logs: rows wrapped in the event envelope as JSON messages.

A message is (topic, seq, value) where value is the JSON object
{event_timestamp, ingestion_timestamp, details}; details holds the typed row
with snake_case names, and default (null) fields are printed too. Timestamps
are written with microseconds and floats in their shortest exact form, so
unpacking gives back the rows unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT}


def envelope_schema(details: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("details", details),
    ])


def pack(rows: DataFrame, topic: str, event_time: str = "event_time", ingestion_time: str = "ingestion_time",
         key: str = "seq") -> DataFrame:
    """Rows to (topic, seq, value) messages."""
    details = [c for c in rows.columns if c not in (key, event_time, ingestion_time)]
    value = F.struct(F.col(event_time).alias("event_timestamp"), F.col(ingestion_time).alias("ingestion_timestamp"),
                     F.struct(*details).alias("details"))
    return rows.select(F.lit(topic).alias("topic"), F.col(key).alias("seq"),
                       F.to_json(value, JSON_OPTIONS).alias("value"))


def unpack(log: DataFrame, topic: str, details: T.StructType, event_time: str = "event_time",
           ingestion_time: str = "ingestion_time", key: str = "seq") -> DataFrame:
    """Messages of one topic back to typed rows; other topics are skipped."""
    parsed = F.from_json(F.col("value"), envelope_schema(details), JSON_OPTIONS)
    return (log.filter(F.col("topic") == topic)
            .select(F.col("seq").alias(key), parsed.alias("m"))
            .select(key, F.col("m.event_timestamp").alias(event_time), F.col("m.ingestion_timestamp").alias(ingestion_time),
                    "m.details.*"))


def write_log(log: DataFrame, path: str, mode: str = "append") -> None:
    """Append a topic log as Parquet, partitioned by topic."""
    log.write.mode(mode).partitionBy("topic").parquet(path)
