"""A restartable micro-batch runner with an exact, row-order lateness gate.

Spark advances its watermark once per micro-batch. The analytics here define
lateness per row instead: a row is judged against the greatest event time of
all rows before it in ingestion (seq) order. The runner makes that exact:

1. The stream is read with a declared schema and processed with foreachBatch.
2. Each batch's rows are labelled with `_seen`, the greatest earlier event
   time, using the running maximum carried over from the previous batch
   (saved per batch id as a small Parquet table in the job folder).
3. Labelled rows are staged as Parquet under `staged/batch_id=N`.
4. The job's step function recomputes the results the batch touched from the
   staged rows and they are written under `results/batch_id=N`.

Every write for batch N replaces only batch N's folder, so a batch replayed
after a failure or restart rewrites the same files: output is exactly once.
Source offsets live in the Structured Streaming checkpoint of the job folder.
A result key's final value is its row in the latest batch that wrote it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from fleetgrid.operators.ordering import dealt, dealt_to_sort, range_bucket, with_running_max_before
from fleetgrid.operators.sequences import DEFAULT_CHUNK_S
from fleetgrid.operators.windows import pane_start, window_ends_of
from fleetgrid.session import checkpoint_path

WATERMARK_DELAY_S = 1


@dataclass
class BatchContext:
    spark: SparkSession
    batch_id: int
    folder: str
    rows: DataFrame          # this batch's labelled rows
    lo: object               # smallest event time in the batch
    hi: object               # greatest event time in the batch
    prior_max_us: int | None = None  # greatest event time of earlier batches (epoch us)
    count: int = 0           # number of rows in the batch
    source: str | None = None  # folder of the staged rows, if another gate staged them

    def staged(self) -> DataFrame:
        """Every labelled row staged so far, this batch included."""
        return self.spark.read.parquet(self.source or os.path.join(self.folder, "staged"))

    def previous_results(self, version_key: list[str]) -> DataFrame | None:
        """The latest result rows per key written by earlier batches, or None before any."""
        try:
            res = self.spark.read.parquet(os.path.join(self.folder, "results"))
        except AnalysisException:
            return None
        return latest_versions(res, version_key, self.batch_id)


def latest_versions(results: DataFrame, version_key: list[str], before_batch: int | None = None) -> DataFrame:
    """Each key's rows from the latest batch that computed it."""
    if before_batch is not None:
        results = results.filter(F.col("batch_id") < before_batch)
    return (results.withColumn("_latest", F.max("batch_id").over(Window.partitionBy(*version_key)))
            .filter(F.col("batch_id") == F.col("_latest")).drop("_latest", "batch_id"))


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return checkpoint_path(spark, "fleetgrid-jobs", job, key)


def _prior_max(spark: SparkSession, folder: str, batch_id: int):
    """Running maximum (epoch us) saved by the latest batch before `batch_id`, if any."""
    try:
        saved = spark.read.parquet(os.path.join(folder, "gate"))
    except AnalysisException:
        return None
    last = saved.filter(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).select("max_us").first()
    return None if last is None else last["max_us"]


def _save_max(spark: SparkSession, folder: str, batch_id: int, max_us) -> None:
    state = spark.range(0, 1, 1, 1).select(F.lit(int(max_us)).cast("long").alias("max_us"))
    state.write.mode("overwrite").parquet(os.path.join(folder, "gate", f"batch_id={batch_id}"))


def order_span(rows: DataFrame, order: str = "seq") -> tuple[int | None, int | None, int]:
    """Smallest and greatest `order`, and the number of rows."""
    return tuple(rows.agg(F.min(order), F.max(order), F.count(F.lit(1))).first())


def label_rows(rows: DataFrame, prior_max_us, ts: str = "event_time", order: str = "seq", span: tuple | None = None) -> DataFrame:
    """Adds `_seen`: the greatest `ts` among rows with a smaller `order`, earlier batches included."""
    lo, hi, count = span or order_span(rows, order)
    labelled = with_running_max_before(rows, order, ts, "_seen_local", range_bucket(order, lo, hi), count)
    prior = F.lit(None).cast("timestamp") if prior_max_us is None else F.timestamp_micros(F.lit(int(prior_max_us)))
    return labelled.withColumn("_seen", F.greatest(F.col("_seen_local"), prior)).drop("_seen_local")


def gated_windows(rows: DataFrame, size_s: int, slide_s: int, lateness_s: int,
                  delay_s: int = WATERMARK_DELAY_S, ts: str = "event_time") -> DataFrame:
    """Rows exploded to the sliding windows they still count for.

    A row misses window [end - size, end) when end - 1 ms + lateness is not
    after the greatest earlier event time minus the watermark delay.
    """
    exploded = rows.withColumn("window_end", F.explode(window_ends_of(F.col(ts), size_s, slide_s)))
    deadline_us = F.unix_micros("window_end") - 1000 + lateness_s * 1_000_000
    seen_us = F.unix_micros("_seen") - delay_s * 1_000_000
    return exploded.filter(F.col("_seen").isNull() | (deadline_us > seen_us))


def first_open_end(slide_s: int, lateness_s: int, delay_s: int = WATERMARK_DELAY_S) -> Column:
    """End, in epoch seconds, of the first window that a row is not too late for, by its `_seen`; null if it is the first row."""
    closed_us = F.unix_micros("_seen") + 1000 - (delay_s + lateness_s) * 1_000_000
    return (F.floor(closed_us / (slide_s * 1_000_000)) + 1) * slide_s


def latest_in_gated_windows(rows: DataFrame, keys: list[str], value: Column, size_s: int, slide_s: int, lateness_s: int,
                            delay_s: int = WATERMARK_DELAY_S, count: int = 0) -> DataFrame:
    """(keys, value, first_end_s, last_end_s): the windows, by their ends, in which a row is the latest of its key.

    They are the windows of `gated_windows`, but no row is copied to them. Of the rows of a key that share a
    `slide_s` long pane and the first window they still count for, only the latest matters. It stays the
    latest until a later row's first window. Give the `count` of rows if it is known: many are dealt to more tasks.
    """
    row = rows.select(
        *keys, value.alias("value"), F.struct("event_time", "seq").alias("at"), F.unix_seconds(pane_start(F.col("event_time"), slide_s)).alias("pane_s"),
        first_open_end(slide_s, lateness_s, delay_s).alias("open_s"))
    row = row.withColumn("first_end_s", F.greatest(F.col("pane_s") + slide_s, "open_s")).filter(F.col("first_end_s") <= F.col("pane_s") + size_s)
    # a later row matters only within `size_s`, so the first panes of an hour are also copied to the hour before; as
    # this comes first, one deal by hour serves both steps below
    hour = F.floor(F.col("pane_s") / DEFAULT_CHUNK_S)
    hours = F.when(F.col("pane_s") - hour * DEFAULT_CHUNK_S < size_s, F.array(hour, hour - 1)).otherwise(F.array(hour))
    row = row.withColumn("of_hour", F.explode(hours))
    latest = dealt_to_sort(row, count, *keys, "of_hour").groupBy(*keys, "of_hour", "pane_s", "first_end_s").agg(
        F.max("at").alias("at"), F.max_by("value", "at").alias("value"))
    later = Window.partitionBy(*keys, "of_hour").orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (latest.withColumn("next_s", F.min("first_end_s").over(later))
            .filter(hour == F.col("of_hour"))
            .withColumn("last_end_s", F.least(F.col("pane_s") + size_s, F.col("next_s") - slide_s))
            .filter("last_end_s >= first_end_s").select(*keys, "value", "first_end_s", "last_end_s"))


def write_results(ctx: BatchContext, step: Callable[[BatchContext], DataFrame | None],
                  publish: Callable[[BatchContext, DataFrame], None] | None = None) -> None:
    """Write what a step makes of a batch, in place of what the batch wrote before."""
    result = step(ctx)
    if result is not None:
        written = os.path.join(ctx.folder, "results", f"batch_id={ctx.batch_id}")
        result.write.mode("overwrite").parquet(written)
        if publish is not None:
            publish(ctx, ctx.spark.read.schema(result.schema).parquet(written))


def run_gated(spark: SparkSession, stream: DataFrame, folder: str,
              step: Callable[[BatchContext], DataFrame | None], ts: str = "event_time",
              order: str = "seq", wait: bool = True, every_s: int | None = None,
              publish: Callable[[BatchContext, DataFrame], None] | None = None, together: list[Column] | None = None):
    """Start a gated stream job: to the end of the available input, or again `every_s` seconds for ever.

    `publish` gets each batch's results once they are written. It gets them again if the batch is
    repeated after a failure, so it must replace what it made of the same batch before. Rows of a batch that
    agree in `together` are staged in one file.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # read again by each action: kept whole, the rows would take many times the room of their files
        span = order_span(batch, order)
        count = span[2]
        if not count:
            return
        prior = _prior_max(spark, folder, batch_id)
        labelled = label_rows(batch, prior, ts, order, span)
        staged_dir = os.path.join(folder, "staged", f"batch_id={batch_id}")
        if together:
            by_key = dealt(labelled, count, *together)
            labelled = labelled.repartition(*together) if by_key is labelled else by_key
        labelled.write.mode("overwrite").parquet(staged_dir)
        rows = spark.read.parquet(staged_dir)
        bounds = rows.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"), F.max(F.unix_micros(ts)).alias("m")).first()
        write_results(BatchContext(spark, batch_id, folder, rows, bounds["lo"], bounds["hi"], prior, count), step, publish)
        new_max = bounds["m"] if prior is None else max(prior, bounds["m"])
        _save_max(spark, folder, batch_id, new_max)

    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if every_s is None else writer.trigger(processingTime=f"{every_s} seconds")
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def final_results(spark: SparkSession, folder: str, version_key: list[str],
                  schema: Callable[[], T.StructType | str]) -> DataFrame:
    """Each result key group's rows from the latest batch that computed the group."""
    try:
        res = spark.read.parquet(os.path.join(folder, "results"))
    except AnalysisException:
        return spark.createDataFrame([], schema())
    return latest_versions(res, version_key)
