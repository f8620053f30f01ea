"""Recorded feed files (.rec, or .rec.bz2) as DataFrames.

A recording starts with a header, "Broker: host:port", "Topics: a,b" and
"Start time: <ISO-8601>", then a blank line, then one line per message:
`<offset seconds> "<topic>" <qos> <retain> <base64 payload>`. Spark's text
source reads the bz2 files directly and splits plain ones across tasks; a last
line without a newline is still read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.operators.ordering import with_global_rank

LINE = r'^([-+0-9.eE]+) "(.*)" ([0-9]+) (\S+) (\S*)$'


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("recording_id"), "value")


def read_recording_headers(spark: SparkSession, path: str) -> DataFrame:
    """(recording_id, broker, topics, start_time) per recording file."""
    lines = _lines(spark, path).filter(F.col("value").rlike(r"^(Broker|Topics|Start time): "))

    def field(name):
        return F.max(F.when(F.col("value").startswith(name + ": "),
                            F.substring_index(F.col("value"), ": ", -1)))
    return lines.groupBy("recording_id").agg(field("Broker").alias("broker"), field("Topics").alias("topics"),
                                             field("Start time").alias("start_time"))


def read_recording_messages(spark: SparkSession, path: str) -> DataFrame:
    """(seq, recording_id, offset_s, topic, qos, retain, payload) of every message line.

    seq numbers messages in (recording, offset) order.
    """
    lines = _lines(spark, path).filter(F.col("value").rlike(LINE))
    retain = F.lower(F.regexp_extract("value", LINE, 4))
    parsed = lines.select(
        "recording_id",
        F.regexp_extract("value", LINE, 1).cast("double").alias("offset_s"),
        F.regexp_extract("value", LINE, 2).alias("topic"),
        F.regexp_extract("value", LINE, 3).cast("int").alias("qos"),
        F.when(retain.isin("1", "true"), 1).otherwise(0).alias("retain"),
        F.decode(F.unbase64(F.regexp_extract("value", LINE, 5)), "UTF-8").alias("payload"))
    ranked = with_global_rank(parsed, ["recording_id", "offset_s", "topic", "payload"], "seq",
                              F.struct("recording_id", F.floor(F.col("offset_s") / 60)))
    return ranked.select("seq", "recording_id", "offset_s", "topic", "qos", "retain", "payload")
