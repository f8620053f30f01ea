"""Message-bus topics (Kafka) as streams.

The jobs are tested on file sources with the same (topic, value) columns; on a
cluster with the Kafka connector these functions read and write the bus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("destination", T.StringType()),
])


def read_topic(spark: SparkSession, servers: str, topic: str | None = None, pattern: str | None = None,
               starting: str = "latest") -> DataFrame:
    """Subscribe to a topic or a topic pattern; rows are (topic, value, timestamp)."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("startingOffsets", starting)
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", topic)
    return reader.load().select("topic", F.col("value").cast("string").alias("value"), "timestamp")


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Append the `value` column to a topic as messages without keys, at least once."""
    return (df.select("value").writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())


def order_messages(orders: DataFrame) -> DataFrame:
    """Stored ride orders as they come from their topic: seq, value (JSON) and timestamp."""
    return orders.select("seq", F.to_json(F.struct("id", "name", "destination")).alias("value"), F.col("event_time").alias("timestamp"))


def read_orders(messages: DataFrame) -> DataFrame:
    """Ride orders from JSON messages {id, name, destination}; order time is the message time.

    Columns of the messages other than value and timestamp stay. Unreadable messages give orders without destination.
    """
    others = [c for c in messages.columns if c not in ("value", "timestamp")]
    parsed = F.from_json(F.col("value"), ORDER_SCHEMA)
    return messages.select(*others, F.col("timestamp").alias("event_time"), parsed.alias("o")).select(
        *others, "event_time", "o.id", "o.name", "o.destination")
