"""The analytics as streaming jobs, each restartable from its job folder.

Each job reads its topic table as a stream with a declared schema, labels rows
with the exact lateness gate of `runner`, recomputes what the micro-batch
touched and appends versioned results. The `*_job(spark, base_dir)` functions
run a job to the end of the available input (availableNow) and return the
final rows; `start_*` variants keep a job running on a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgrid.functions.columns import delay_minutes
from fleetgrid.functions.geocell import geocell
from fleetgrid.operators import analytics, latency, pooling, profiling, trips
from fleetgrid.operators.ordering import dealt
from fleetgrid.sources import feed as feedsrc
from fleetgrid.sources import topics
from fleetgrid.sources.tables import read_table, stream_table
from fleetgrid.streaming.flows import flow_results, start_flow_direction
from fleetgrid.streaming.keyed import Gate, await_all, run_windows, start_gate, vehicle_keys
from fleetgrid.streaming.pickups import pickup_results, start_ride_pooling
from fleetgrid.streaming.runner import (
    WATERMARK_DELAY_S,
    BatchContext,
    final_results,
    gated_windows,
    job_folder,
    latest_in_gated_windows,
    run_gated,
)
from fleetgrid.streaming.stops import emergency_stop_results, start_emergency_stops


def _ts_lit(value: dt.datetime, seconds: float = 0.0) -> Column:
    return F.lit(value + dt.timedelta(seconds=seconds)).cast("timestamp")


def _touched(ctx: BatchContext, size_s: int, lateness_s: int, ts: str = "event_time") -> tuple[DataFrame, Column]:
    """Staged rows that can hold a window touched by this batch, and that window filter.

    Rows too late for all their windows touch none, however old their time is.
    """
    reach_us = F.unix_micros(ts) + (size_s + lateness_s + WATERMARK_DELAY_S) * 1_000_000
    accepted = ctx.rows.filter(F.col("_seen").isNull() | (reach_us > F.unix_micros("_seen")))
    lo, hi = accepted.agg(F.min(ts), F.max(ts)).first()
    if lo is None:
        return ctx.staged().limit(0), F.lit(False)
    rows = ctx.staged().filter((F.col(ts) >= _ts_lit(lo, -size_s)) & (F.col(ts) < _ts_lit(hi, size_s)))
    return rows, (F.col("window_end") > _ts_lit(lo)) & (F.col("window_end") <= _ts_lit(hi, size_s))


def _ends(slide_s: int) -> Column:
    """A row for each window of `latest_in_gated_windows`."""
    seconds = F.sequence("first_end_s", "last_end_s", F.lit(slide_s).cast("long"))
    return F.explode(F.transform(seconds, F.timestamp_seconds)).alias("window_end")


def _run(spark, base_dir, table, job, step, version_key, schema, ts="event_time", prepare=None,
         max_files_per_trigger=None):
    folder = job_folder(spark, job, os.path.abspath(base_dir))
    stream = stream_table(spark, base_dir, table, max_files_per_trigger)
    if prepare is not None:
        stream = prepare(stream)
    run_gated(spark, stream, folder, step, ts=ts)
    return final_results(spark, folder, version_key, schema)


# --- windowed aggregations -----------------------------------------------------------------------

def vehicle_distribution_step(ctx: BatchContext, size_s=30, slide_s=5, lateness_s=0) -> DataFrame:
    rows, in_range = _touched(ctx, size_s, lateness_s)
    # identical repeated rows cannot change a vehicle's latest row, so they stay
    rows = rows.select(
        "seq", "event_time", "_seen", F.col("vehicle.operator").alias("operator"),
        F.col("vehicle.number").alias("number"), "latitude", "longitude")
    latest = latest_in_gated_windows(rows, ["operator", "number"], F.struct("latitude", "longitude"), size_s, slide_s, lateness_s, count=rows.count())
    return (latest.withColumn("geocell", geocell("value.latitude", "value.longitude")).select("geocell", _ends(slide_s)).filter(in_range)
            .groupBy("window_end", "geocell").agg(F.count(F.lit(1)).alias("vehicle_count")))


def delay_distribution_step(ctx: BatchContext, size_s=300, slide_s=5, lateness_s=5) -> DataFrame:
    rows, in_range = _touched(ctx, size_s, lateness_s)
    arrivals = rows.count()
    rows = (rows.filter(F.col("scheduled_arrival").isNotNull()).dropDuplicates(["seq"])
            .select("event_time", "_seen", geocell("latitude", "longitude").alias("geocell"),
                    delay_minutes("event_time", "scheduled_arrival").alias("delay")))
    # a task counts the copies of its rows for all their windows in memory, so copies decide how many rows it gets
    rows = dealt(rows, arrivals * (size_s // slide_s), "geocell", F.date_trunc("hour", "event_time"))
    windows = gated_windows(rows, size_s, slide_s, lateness_s).filter(in_range)
    hist = windows.groupBy("window_end", "geocell", "delay").agg(F.count(F.lit(1)).alias("n"))
    grouped = hist.groupBy("window_end", "geocell").agg(
        F.array_sort(F.collect_list(F.struct(F.col("delay").alias("value"), "n"))).alias("h"),
        F.sum("n").alias("total"))
    return grouped.select("window_end", "geocell",
                          *[analytics.nearest_rank(F.col("h"), F.col("total"), p).alias(f"p{p}") for p in (50, 90, 99)])


def delay_updates_step(ctx: BatchContext, size_s=300, slide_s=5, lateness_s=5) -> DataFrame:
    """A delay window's first result and one more after each allowed late arrival.

    An arrival is late for a window that an earlier arrival has already closed. Punctual
    arrivals are counted per delay; only late ones, a few seconds' worth, stay single rows.
    """
    rows, in_range = _touched(ctx, size_s, lateness_s)
    rows = (rows.filter(F.col("scheduled_arrival").isNotNull()).dropDuplicates(["seq"])
            .select("seq", "event_time", "_seen", geocell("latitude", "longitude").alias("geocell"),
                    delay_minutes("event_time", "scheduled_arrival").alias("value")))
    windows = gated_windows(rows, size_s, slide_s, lateness_s).filter(in_range)
    late = F.unix_micros("window_end") - 1000 <= F.unix_micros("_seen") - WATERMARK_DELAY_S * 1_000_000
    counts = windows.groupBy("window_end", "geocell", "value", F.when(late, F.col("seq")).alias("late_seq")).agg(
        F.count(F.lit(1)).alias("n"))
    updates = (counts.groupBy("window_end", "geocell")
               .agg(F.array_sort(F.collect_list(F.struct("value", "n", "late_seq"))).alias("all"))
               .withColumn("late_seq", F.explode(F.array_distinct("all.late_seq")))
               .withColumn("h", F.filter("all", lambda part: part["late_seq"].isNull() | F.coalesce(
                   part["late_seq"] <= F.col("late_seq"), F.lit(False))))
               .withColumn("total", F.aggregate("h", F.lit(0).cast("long"), lambda total, part: total + part["n"])))
    return updates.select("window_end", "geocell", "late_seq",
                          *[analytics.nearest_rank(F.col("h"), F.col("total"), p).alias(f"p{p}") for p in (50, 90, 99)])


def final_stop_distribution_step(trip_table: DataFrame, size_s=300, slide_s=5, lateness_s=0):
    stops = trips.final_stop_cells(trip_table)

    def step(ctx: BatchContext) -> DataFrame:
        rows, in_range = _touched(ctx, size_s, lateness_s)
        rows = rows.select(
            "seq", "event_time", "_seen", "route", F.col("vehicle.operator").alias("operator"),
            F.col("vehicle.number").alias("number"))
        latest = latest_in_gated_windows(rows, ["operator", "number"], F.col("route"), size_s, slide_s, lateness_s, count=rows.count())
        latest = latest.select(F.col("value").alias("route"), _ends(slide_s)).filter(in_range)
        keyed = trips.with_trip_key(latest, F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND"))
        joined = keyed.join(stops, on=trips.TRIP_KEY, how="inner")
        return joined.groupBy("window_end", "geocell").agg(F.count(F.lit(1)).alias("vehicle_count"))
    return step


def vehicle_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: vehicles per cell in 30 s windows by 5 s, no allowed lateness."""
    from fleetgrid.plans.telemetry import vehicle_distribution
    return _run(spark, base_dir, "vehicle_positions", "vehicle_distribution", vehicle_distribution_step,
                ["window_end"], lambda: vehicle_distribution(spark, base_dir).schema,
                prepare=lambda positions: positions.select("seq", "event_time", "vehicle", "latitude", "longitude"))


def delay_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: delay percentiles per cell in 5 min windows by 5 s, 5 s allowed lateness."""
    from fleetgrid.plans.telemetry import delay_distribution
    return _run(spark, base_dir, "stop_arrivals", "delay_distribution", delay_distribution_step,
                ["window_end"], lambda: delay_distribution(spark, base_dir).schema)


def delay_distribution_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: delay percentiles per window and cell, given out again after each allowed late arrival.

    `late_seq` is the arrival that caused the result, null for the window's first one.
    """
    return _run(spark, base_dir, "stop_arrivals", "delay_updates", delay_updates_step, ["window_end"],
                lambda: "window_end timestamp, geocell long, late_seq long, p50 long, p90 long, p99 long")


def final_stop_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: vehicles per final-stop cell, trips looked up in the trip dimension."""
    from fleetgrid.plans.telemetry import final_stop_distribution
    step = final_stop_distribution_step(read_table(spark, base_dir, "trip_stops"))
    return _run(spark, base_dir, "vehicle_positions", "final_stop_distribution", step,
                ["window_end"], lambda: final_stop_distribution(spark, base_dir).schema)


def flow_direction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: most travelled edge per origin cell in 5 min windows by 5 s."""
    folder = job_folder(spark, "flow_direction", os.path.abspath(base_dir))
    start_flow_direction(spark, stream_table(spark, base_dir, "vehicle_positions"), folder).awaitTermination()
    return flow_results(spark, folder)


# --- per-vehicle patterns ------------------------------------------------------------------------

def _emergency_stops(spark: SparkSession, base_dir: str, job: str, strict: bool) -> DataFrame:
    folder = job_folder(spark, job, os.path.abspath(base_dir))
    stream = stream_table(spark, base_dir, "vehicle_positions").drop("ingestion_time", "route", "heading")
    start_emergency_stops(spark, stream, folder, strict=strict).awaitTermination()
    return emergency_stop_results(spark, folder)


def emergency_stop_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: emergency stops (rows between may be anything), late rows dropped first."""
    return _emergency_stops(spark, base_dir, "emergency_stop", strict=False)


def emergency_stop_sql_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: the strict pattern, late rows dropped first."""
    return _emergency_stops(spark, base_dir, "emergency_stop_sql", strict=True)


# --- ride pooling --------------------------------------------------------------------------------

def ride_pooling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: pickups per destination from JSON order messages, late orders dropped; also written as JSON messages."""
    folder = job_folder(spark, "ride_pooling", os.path.abspath(base_dir))
    orders = topics.read_orders(topics.order_messages(stream_table(spark, base_dir, "ride_orders")))
    start_ride_pooling(spark, orders, folder).awaitTermination()
    result = pickup_results(spark, folder)
    pooling.pickup_messages(result).write.mode("overwrite").text(os.path.join(folder, "pickup_messages"))
    return result


# --- latency tracking ----------------------------------------------------------------------------

def latency_step(ctx: BatchContext) -> DataFrame:
    """Pairs whose first result arrived in this batch; earlier pairs are never rewritten."""
    bounds = ctx.rows.agg(F.min("seq").alias("a"), F.max("seq").alias("b")).first()
    matches = latency.probe_matches(ctx.staged().drop("_seen"))
    new = matches.filter(F.col("egress_seq").between(bounds["a"], bounds["b"]))
    rows = latency.tracking_rows(new)
    (rows.select("job", "ingress_ingestion_timestamp", "ingress_consumption_timestamp",
                 "egress_ingestion_timestamp", "egress_consumption_timestamp")
     .write.mode("overwrite").option("header", "true")
     .csv(os.path.join(ctx.folder, "csv", f"batch_id={ctx.batch_id}")))
    return rows


def latency_tracking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: the tracker's rows (four stamps and latencies) per probe and job, also as CSV."""
    from fleetgrid.plans.latency import probe_matches

    def schema():
        return latency.tracking_rows(probe_matches(spark, base_dir)).schema
    return _run(spark, base_dir, "probe_log", "latency_tracking", latency_step, ["ingress_seq", "job"], schema,
                ts="_ts", prepare=lambda s: s.withColumn("_ts", F.timestamp_millis("received_ms")))


# --- event counts --------------------------------------------------------------------------------

def _count_rows(stream: DataFrame) -> DataFrame:
    levels = feedsrc.topic_levels(F.col("topic"))
    ev = F.try_element_at(levels, F.lit(6))
    mode = F.try_element_at(levels, F.lit(7))
    rows = stream.filter(F.col("topic").startswith(feedsrc.ONGOING_PREFIX) & ev.isin("arr", "dep") &
                         mode.isin("bus", "tram") & (F.size(levels) >= 15)).withColumn("mode", mode)
    parsed = feedsrc.parse_payload(rows)
    return (parsed.select("seq", F.col("_key").alias("event_type"), "mode",
                          F.try_to_timestamp(F.col("_e.tst")).alias("ts"))
            .filter(F.col("ts").isNotNull() & F.col("event_type").isNotNull()))


def event_count_step(on_lines: Callable[[int, DataFrame], None] | None = None, sizes=(5, 10, 30), delay_s=2):
    def step(ctx: BatchContext) -> DataFrame:
        rows = ctx.staged().filter((F.col("ts") >= _ts_lit(ctx.lo, -max(sizes))) &
                                   (F.col("ts") < _ts_lit(ctx.hi, max(sizes))))
        sized = rows.withColumn("size_s", F.explode(F.array(*[F.lit(s) for s in sizes])))
        start_us = F.floor(F.unix_micros("ts") / (F.col("size_s") * 1_000_000)) * F.col("size_s") * 1_000_000
        end_us = start_us + F.col("size_s") * 1_000_000
        kept = sized.filter(F.col("_seen").isNull() | (end_us - 1000 > F.unix_micros("_seen") - delay_s * 1_000_000))
        lo_us = F.unix_micros(_ts_lit(ctx.lo))
        # rows reach one window past the batch, so later windows are only partly there
        hi_us = F.unix_micros(_ts_lit(ctx.hi))
        touched = kept.filter((end_us > lo_us) & (start_us <= hi_us)).withColumn("window_start", F.timestamp_micros(start_us.cast("long")))
        counts = touched.groupBy("size_s", "window_start", "event_type", "mode").agg(
            F.count(F.lit(1)).alias("message_count"))
        counts = counts.select(
            F.col("size_s").cast("int").alias("size_s"), "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.col("size_s").cast("long") * 1_000_000)
            .alias("window_end"), "event_type", "mode", "message_count")
        result = profiling.count_descriptions(counts)
        if on_lines is not None:
            on_lines(ctx.batch_id, result)
        return result
    return step


def publish(df: DataFrame, handler: Callable[[list], None]) -> None:
    """Deliver rows to an external callback, one call per partition, from the executors."""
    df.foreachPartition(lambda rows: handler([r.asDict() for r in rows]))


def event_count_job(spark: SparkSession, base_dir: str,
                    callback: Callable[[list], None] | None = None, console: bool = True) -> DataFrame:
    """Stream job: counts per type and mode in tumbling 5, 10, 30 s windows with a text line.

    The 10 s lines go to the console, unless `console` is off, and the 30 s lines to `callback` when given.
    """
    def deliver(batch_id: int, result: DataFrame) -> None:
        if console:
            lines = result.filter(F.col("size_s") == 10).select("description").persist()
            lines.show(max(lines.count(), 1), truncate=False)
            lines.unpersist()
        if callback is not None:
            publish(result.filter(F.col("size_s") == 30).select("description"), callback)

    from fleetgrid.plans.recorded_feed import event_counts

    def schema():
        return profiling.count_descriptions(event_counts(spark, base_dir)).schema
    return _run(spark, base_dir, "feed_messages", "event_counts", event_count_step(deliver),
                ["size_s", "window_start"], schema, ts="ts", prepare=_count_rows)


# --- late rows -----------------------------------------------------------------------------------

def late_split_step(size_s: int = 3, lateness_s: int = 4):
    """Label a batch's rows against their tumbling window and write the accepted and the
    too-late rows to two separate tables."""
    def step(ctx: BatchContext) -> DataFrame:
        # a row that comes again keeps the verdict of its first copy
        earlier = ctx.staged().filter(F.col("batch_id") < ctx.batch_id).select("seq")
        rows = dealt(ctx.rows, ctx.count, "seq").dropDuplicates(["seq"]).join(earlier, "seq", "left_anti")
        start_us = F.floor(F.unix_micros("event_time") / (size_s * 1_000_000)) * size_s * 1_000_000
        cutoff_us = start_us + size_s * 1_000_000 - 1000 + lateness_s * 1_000_000
        labelled = (rows.withColumn("window_start", F.timestamp_micros(start_us.cast("long")))
                    .withColumn("too_late", F.coalesce(cutoff_us <= F.unix_micros("_seen"), F.lit(False))))
        for name, flag in (("accepted", False), ("too_late", True)):
            (labelled.filter(F.col("too_late") == flag).drop("_seen", "too_late").write.mode("overwrite")
             .parquet(os.path.join(ctx.folder, name, f"batch_id={ctx.batch_id}")))
        return labelled.select("seq", "window_start", "too_late")
    return step


def late_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: positions split into rows accepted by their 3 s window and rows too late
    for it (4 s lateness), in two tables; returns every row's verdict."""
    from fleetgrid.plans.telemetry import late_row_split
    return _run(spark, base_dir, "vehicle_positions", "late_split", late_split_step(), ["seq"],
                lambda: late_row_split(spark, base_dir).schema)


# --- raw feed archive ----------------------------------------------------------------------------

def feed_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: archive every raw message with its receipt time, partitioned by receipt date.

    The Parquet file sink and its checkpoint make the archive exactly once
    across stops and restarts.
    """
    folder = job_folder(spark, "feed_archive", os.path.abspath(base_dir))
    archive = os.path.join(folder, "archive")
    headers = trips.broadcast_if_small(read_table(spark, base_dir, "recordings"))
    stream = stream_table(spark, base_dir, "feed_messages")
    rows = (stream.join(headers, "recording_id", "left")
            .withColumn("received_at", feedsrc.receipt_time(F.col("start_time"), F.col("offset_s")))
            .withColumn("receipt_date", F.to_date("received_at"))
            .select("seq", "recording_id", "received_at", "receipt_date", "topic", "qos", "retain", "payload"))
    query = (rows.writeStream.format("parquet").partitionBy("receipt_date")
             .option("path", archive).option("checkpointLocation", os.path.join(folder, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(archive).select("seq", "recording_id", "received_at", "receipt_date", "topic",
                                              "qos", "retain", "payload")


# --- ingestion -----------------------------------------------------------------------------------

MESSAGES_PER_TASK = 100_000


def start_ingestion(spark: SparkSession, base_dir: str) -> tuple[StreamingQuery, str]:
    """Start streaming the recorded raw feed into typed topic tables and a rejects table; returns the query and their folder.

    Each micro-batch writes input.vehicle-position, input.arrival and
    input.departure tables in their topic schemas, plus rejected messages with
    a reason, into folders keyed by batch id, so a replayed batch rewrites the
    same files.
    """
    folder = job_folder(spark, "ingestion", os.path.abspath(base_dir))
    headers = trips.broadcast_if_small(read_table(spark, base_dir, "recordings"))
    stream = stream_table(spark, base_dir, "feed_messages")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # payloads take many times the room of their files, so few messages go to one task
        timed = feedsrc.with_receipt_times(feedsrc.subscribed(dealt(batch, batch.count(), "seq", per_task=MESSAGES_PER_TASK)), headers)
        classified = feedsrc.classify(timed).persist()
        kept = feedsrc.typed_topic_rows(feedsrc.normalized(classified))
        out = os.path.join(folder, "topics")
        feedsrc.to_typed_positions(feedsrc.positions(kept, keep=["received_at"])).write.mode("overwrite") \
            .parquet(os.path.join(out, "input.vehicle-position", f"batch_id={batch_id}"))
        for topic, kind in (("input.arrival", "ars"), ("input.departure", "dep")):
            feedsrc.to_typed_stop_events(feedsrc.stop_events(kept, kind, keep=["received_at"])).write \
                .mode("overwrite").parquet(os.path.join(out, topic, f"batch_id={batch_id}"))
        kept.select("seq", "topic", "event_time", "received_at", "vehicle_type", "operator", "number",
                    "latitude", "longitude").write.mode("overwrite") \
            .parquet(os.path.join(folder, "ingested", f"batch_id={batch_id}"))
        feedsrc.rejects(classified).write.mode("overwrite").parquet(os.path.join(folder, "rejects",
                                                                                 f"batch_id={batch_id}"))
        classified.unpersist()

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    return query, folder


def run_ingestion(spark: SparkSession, base_dir: str) -> str:
    """Ingest all messages there are; returns the folder of the tables."""
    query, folder = start_ingestion(spark, base_dir)
    query.awaitTermination()
    return folder


def ingestion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: the messages ingested into the typed topic tables."""
    return spark.read.parquet(os.path.join(run_ingestion(spark, base_dir), "ingested")).drop("batch_id")


def feed_ingestion_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream job: the subscribed messages that ingestion rejects, each with the reason."""
    return spark.read.parquet(os.path.join(run_ingestion(spark, base_dir), "rejects")).drop("batch_id")


# --- one entry point for all analytics -----------------------------------------------------------

WINDOW_JOBS = {
    # name: (input table, job folder, step factory)
    "vehicle-distribution": ("vehicle_positions", "vehicle_distribution", lambda trips: vehicle_distribution_step),
    "delay-distribution": ("stop_arrivals", "delay_distribution", lambda trips: delay_distribution_step),
    "final-stop-distribution": ("vehicle_positions", "final_stop_distribution", final_stop_distribution_step),
}
KEYED_JOBS = {
    # name: (job folder, how to start it on positions)
    "flow-direction": ("flow_direction", start_flow_direction),
    "emergency-stop-streaming": ("emergency_stop", start_emergency_stops),
    "emergency-stop-table": ("emergency_stop_sql", partial(start_emergency_stops, strict=True)),
}
LIVE_JOBS = (*WINDOW_JOBS, *KEYED_JOBS)


def positions_gate(spark: SparkSession, base_dir: str, folder: str, every_s: int | None, max_files_per_trigger: int | None) -> Gate:
    """Label and stage the positions once, for all analyses that run together."""
    # nothing that the analyses do not read
    stream = stream_table(spark, base_dir, "vehicle_positions", max_files_per_trigger).drop("ingestion_time", "heading")
    return start_gate(spark, stream, folder, vehicle_keys(), every_s)


def analytics_folder(spark: SparkSession, base_dir: str, job: str) -> str:
    return job_folder(spark, f"analytics/{job}", os.path.abspath(base_dir))


def start_analytics(spark: SparkSession, base_dir: str, every_s: int | None = 5,
                    max_files_per_trigger: int | None = 1) -> list:
    """Start the analytics stream jobs on a processing-time trigger and return the running queries.

    Without `every_s` each ends when it has read all input there is; `await_all` waits for that.
    Those on positions stand behind one gate. Each has a folder of its own, apart from
    those of the `*_job` functions, and a restart resumes from its checkpoint, state and results.
    """
    gate = positions_gate(spark, base_dir, analytics_folder(spark, base_dir, "positions"), every_s, max_files_per_trigger)
    queries = []
    for table, folder_name, make_step in WINDOW_JOBS.values():
        folder = analytics_folder(spark, base_dir, folder_name)
        step = make_step(read_table(spark, base_dir, "trip_stops"))
        if table == "vehicle_positions":
            queries.append(run_windows(spark, gate, folder, step))
        else:
            queries.append(run_gated(spark, stream_table(spark, base_dir, table, max_files_per_trigger), folder, step, wait=False, every_s=every_s))
    for folder_name, start in KEYED_JOBS.values():
        queries.append(start(spark, gate, analytics_folder(spark, base_dir, folder_name), every_s=every_s))
    return queries


CELL_COUNTS = "window_end timestamp, geocell long, vehicle_count long"
WINDOW_RESULTS = {
    "vehicle-distribution": CELL_COUNTS,
    "delay-distribution": "window_end timestamp, geocell long, p50 long, p90 long, p99 long",
    "final-stop-distribution": CELL_COUNTS,
}


def live_results(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The final results of one of LIVE_JOBS, from its folder."""
    if job in WINDOW_RESULTS:
        return final_results(spark, folder, ["window_end"], lambda: WINDOW_RESULTS[job])
    return flow_results(spark, folder) if job == "flow-direction" else emergency_stop_results(spark, folder)


def analytics_entry_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all analytics stream jobs at the same time; each resumes from its own folder.

    Returns one row per job with the number of final result rows.
    """
    await_all(start_analytics(spark, base_dir, every_s=None, max_files_per_trigger=None))
    folders = {**{name: folder for name, (_, folder, _) in WINDOW_JOBS.items()}, **{name: folder for name, (folder, _) in KEYED_JOBS.items()}}
    rows = [(name, live_results(spark, analytics_folder(spark, base_dir, folder), name).count()) for name, folder in folders.items()]
    return spark.createDataFrame(rows, "job string, result_rows long")
