"""The latency, message-time and minute-count tables as CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

METRIC_SCHEMAS = {
    "latency": T.StructType([
        T.StructField("job", T.StringType()),
        T.StructField("ingress_ingestion_timestamp", T.LongType()),
        T.StructField("ingress_consumption_timestamp", T.LongType()),
        T.StructField("egress_ingestion_timestamp", T.LongType()),
        T.StructField("egress_consumption_timestamp", T.LongType()),
    ]),
    "message_times": T.StructType([
        T.StructField("event_type", T.StringType()),
        T.StructField("ingestion_timestamp", T.DoubleType()),
        T.StructField("event_timestamp", T.DoubleType()),
    ]),
    "minute_counts": T.StructType([
        T.StructField("minute_start", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]),
}


def read_metrics(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read CSV metric files of one kind with their declared schema."""
    return spark.read.schema(METRIC_SCHEMAS[kind]).option("header", "true").csv(path)


def write_metrics(df: DataFrame, path: str, kind: str, mode: str = "append") -> None:
    """Write a metric table as CSV with a header, columns in the declared order."""
    df.select(*[f.name for f in METRIC_SCHEMAS[kind].fields]).write.mode(mode).option("header", "true").csv(path)
