"""Load test: a recording replayed at multiples of its volume through ingestion and all running analyses."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.session import checkpoint_path
from fleetgrid.sources.tables import SCHEMAS, read_table, table_path
from fleetgrid.streaming import jobs
from fleetgrid.streaming.keyed import Chain, await_all

OPERATOR = r'"oper" *: *([0-9]+)'
TOPIC_TABLES = {"input.vehicle-position": "vehicle_positions", "input.arrival": "stop_arrivals"}


def multiplied(messages: DataFrame, multiple: int) -> DataFrame:
    """`multiple` copies of every raw message, one after the other; copy i has its operator raised by 100,000 i,
    so that its vehicles are vehicles of their own. Messages without a numeric operator are copied as they are."""
    copies = messages.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(multiple - 1))))
    operator = F.regexp_extract("payload", OPERATOR, 1).try_cast("int") + F.col("copy") * 100_000
    renamed = F.regexp_replace("payload", F.lit(OPERATOR), F.concat(F.lit('"oper":'), operator.cast("string")))
    return copies.select((F.col("seq") * multiple + F.col("copy")).alias("seq"), "recording_id", "offset_s", "topic", "qos", "retain",
                         F.coalesce(renamed, "payload").alias("payload"))


def seconds_spent(query) -> float:
    """Seconds that a streaming query worked, from its progress reports. Their row counts hold a row again for each time a batch is read."""
    if isinstance(query, Chain):
        return seconds_spent(query.gate) + seconds_spent(query.second)
    return sum(r["durationMs"].get("triggerExecution", 0) for r in query.recentProgress) / 1000


def replay_load_test(spark: SparkSession, base_dir: str, multiples: tuple[int, ...] = (1, 4)) -> DataFrame:
    """(multiple, job, input_rows, seconds, rows_per_second) of ingestion and of every analysis, for each multiple of the feed.

    The raw messages are multiplied and ingested as a stream; all analyses then run at the same
    time on the topics that this gives. Their times come from the progress that the streaming queries report, their rows from the tables. The row
    "all" sets the raw messages against the time from the first message read to the last result written:
    the rate that the whole chain sustains. An empty feed has no rates. These are measurements and differ from run to run.
    """
    rows = []
    for multiple in multiples:
        base = checkpoint_path(spark, "fleetgrid-load-test", uuid.uuid4().hex)
        multiplied(read_table(spark, base_dir, "feed_messages"), multiple).write.parquet(table_path(base, "feed_messages"))
        for name in ("recordings", "trip_stops"):
            read_table(spark, base_dir, name).write.parquet(table_path(base, name))

        start = time.perf_counter()
        ingestion, folder = jobs.start_ingestion(spark, base)
        ingestion.awaitTermination()
        for topic, table in TOPIC_TABLES.items():
            typed = spark.read.schema(SCHEMAS[table]).parquet(os.path.join(folder, "topics", topic))
            typed.select(*SCHEMAS[table].names).write.parquet(table_path(base, table))
        queries = jobs.start_analytics(spark, base, every_s=None, max_files_per_trigger=None)
        await_all(queries)
        elapsed = time.perf_counter() - start

        size = {table: read_table(spark, base, table).count() for table in ("feed_messages", *TOPIC_TABLES.values())}
        work = {"ingestion": (size["feed_messages"], seconds_spent(ingestion))}
        for name, query in zip(jobs.LIVE_JOBS, queries):
            table = jobs.WINDOW_JOBS[name][0] if name in jobs.WINDOW_JOBS else "vehicle_positions"
            work[name] = (size[table], seconds_spent(query))
        work["all"] = (size["feed_messages"], elapsed)
        rows += [(multiple, job, n, seconds, n / seconds if n and seconds else None) for job, (n, seconds) in work.items()]
    return spark.createDataFrame(rows, "multiple int, job string, input_rows long, seconds double, rows_per_second double")
