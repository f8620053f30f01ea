"""Profiling of recorded feeds: volume over time, rates, lags and operators.

All work is grouped aggregation over the whole recording; no step collects a
series into one task. Global extremes (a series' range, the first receipt) are
one-row aggregates joined back on a constant key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.operators.ordering import join_one
from fleetgrid.operators.trips import broadcast_if_small
from fleetgrid.sources import feed as feedsrc

PROFILED_TYPES = ("VP", "ARS", "DEP")
HELSINKI = "Europe/Helsinki"
BERLIN = "Europe/Berlin"


def message_rate(feed: DataFrame, bin_s: float = 60.0) -> DataFrame:
    """Messages and messages per second per bin of each recording, from its first message."""
    first = feed.groupBy("recording_id").agg(F.min("offset_s").alias("_first"))
    # one row per recording: broadcast, so that a long recording is not sent to one task
    binned = feed.join(broadcast_if_small(first), "recording_id").withColumn(
        "bin_index", F.floor((F.col("offset_s") - F.col("_first")) / bin_s).cast("long"))
    return (binned.groupBy("recording_id", "bin_index").agg(F.count(F.lit(1)).alias("message_count"))
            .withColumn("messages_per_second", F.col("message_count") / F.lit(float(bin_s))))


def recording_summary(feed: DataFrame, recordings: DataFrame) -> DataFrame:
    """Broker, topics, start, end, total messages and mean rate per recording."""
    stats = feed.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("message_count"),
        (F.max("offset_s") - F.min("offset_s")).alias("_span"))
    start = feedsrc.start_instant(F.col("start_time"))
    return stats.join(recordings, "recording_id").select(
        "recording_id", "broker", "topics",
        start.alias("start"),
        F.timestamp_micros(F.unix_micros(start) + F.round(F.col("_span")).cast("long") * 1_000_000).alias("end"),
        "message_count",
        F.when(F.col("_span") > 0, F.col("message_count") / F.col("_span")).alias("mean_rate"))


def minute_counts(feed: DataFrame, recordings: DataFrame, minutes: int = 1440) -> DataFrame:
    """Messages per minute since the recording start; minutes close on the right and
    the recording's last (partial) minute is left out."""
    minute = F.greatest(F.ceil(F.col("offset_s") / 60) - 1, F.lit(0)).cast("int")
    counts = (feed.withColumn("minute", minute)
              .groupBy("recording_id", "minute").agg(F.count(F.lit(1)).alias("message_count")))
    last = counts.groupBy("recording_id").agg(F.max("minute").alias("_last"))
    start_s = F.unix_seconds(feedsrc.start_instant(F.col("start_time")))
    return (counts.join(last, "recording_id").filter((F.col("minute") < F.col("_last")) & (F.col("minute") < minutes))
            .join(recordings.select("recording_id", "start_time"), "recording_id")
            .select("recording_id", "minute",
                    (start_s + F.col("minute") * 60).cast("double").alias("minute_start"),
                    "message_count"))


def hourly_volume(minute_counts_df: DataFrame, zone: str = HELSINKI) -> DataFrame:
    """Messages per local hour of day, summed over recordings."""
    hour = F.hour(F.from_utc_timestamp(F.timestamp_seconds(F.col("minute_start").cast("long")), zone))
    return (minute_counts_df.groupBy(hour.alias("hour"))
            .agg(F.sum("message_count").cast("long").alias("message_count")))


def volume_peak(minute_counts_df: DataFrame) -> DataFrame:
    """Total, mean and busiest minute (earliest on ties) per recording."""
    best = F.max_by(F.struct("minute_start", "message_count"),
                    F.struct(F.col("message_count"), -F.col("minute_start")))
    return (minute_counts_df.groupBy("recording_id")
            .agg(F.sum("message_count").cast("long").alias("total"),
                 F.avg("message_count").alias("mean"), best.alias("_p"))
            .select("recording_id", "total", "mean",
                    F.col("_p.minute_start").alias("peak_minute_start"),
                    F.col("_p.message_count").alias("peak_count")))


def operator_census(feed: DataFrame) -> DataFrame:
    """Distinct operators in ongoing VP, ARS and DEP messages, with min and max."""
    parsed = feedsrc.parse_payload(feed.filter(F.col("topic").startswith("/hfp/v2/journey/ongoing")))
    oper = F.col("_e.oper")
    ops = (parsed.filter(F.col("_type").isin(*PROFILED_TYPES))
           .select(F.when(oper.rlike(r"^-?[0-9]+$"), oper.try_cast("int")).alias("op"))
           .filter(F.col("op").isNotNull()).distinct())
    return ops.agg(F.sort_array(F.collect_list("op")).alias("operators"),
                   F.count(F.lit(1)).alias("operator_count"),
                   F.min("op").alias("min_operator"), F.max("op").alias("max_operator"))


def message_times(feed: DataFrame, recordings: DataFrame, until_s: float | None = 60.0) -> DataFrame:
    """(seq, event_type, ingestion_timestamp, event_timestamp) in epoch ms for ongoing
    VP, ARS and DEP messages, optionally only in the recording's first `until_s`."""
    rows = feed.filter(F.col("topic").startswith("/hfp/v2/journey/ongoing"))
    if until_s is not None:
        rows = rows.filter(F.col("offset_s") < until_s)
    rows = feedsrc.parse_payload(feedsrc.with_receipt_times(rows, recordings))
    return rows.filter(F.col("_type").isin(*PROFILED_TYPES)).select(
        "seq", F.lower("_type").alias("event_type"),
        (F.unix_micros("received_at") / 1000.0).alias("ingestion_timestamp"),
        (F.unix_micros(F.try_to_timestamp(F.col("_e.tst"))) / 1000.0).alias("event_timestamp"))


def ingestion_lag(times: DataFrame) -> DataFrame:
    """Receipt minus event time in ms; negative when the event is stamped after receipt."""
    return times.select("seq", "event_type",
                        (F.col("ingestion_timestamp") - F.col("event_timestamp")).alias("lag_ms"))


LETTERS = "MFEDCBAZYXWVUTS"


def letter_values(lags: DataFrame, value: str = "lag_ms") -> DataFrame:
    """Letter values of a distribution: median, then the fourths, eighths, ... tails.

    Exact, from the count of each different value. Each letter halves the tails; the last one
    still has about eight values beyond it on either side.
    """
    tails = [0.5 ** depth for depth in range(1, len(LETTERS) + 1)]
    counts = lags.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("n"))
    found = counts.agg(F.percentile(value, tails, F.col("n")).alias("lower"), F.percentile(value, [1 - t for t in tails], F.col("n")).alias("upper"),
                       F.sum("n").alias("sample_count"))
    letters = F.array(*map(F.lit, LETTERS))
    return (
        found.select(F.posexplode(F.arrays_zip("lower", "upper", letters.alias("letter"))).alias("at", "v"), "sample_count")
        .filter(F.col("at") < F.greatest(F.lit(1), F.floor(F.log2("sample_count")) - 3))
        .select((F.col("at") + 1).alias("depth"), "v.letter", "v.lower", "v.upper", "sample_count")
    )


def volume_histogram(times: DataFrame, bins: int = 180) -> DataFrame:
    """Equal-width histogram of receipt time per event type and for 'all'."""
    series = times.select(F.explode(F.array(F.col("event_type"), F.lit("all"))).alias("series"),
                          "ingestion_timestamp")
    ranges = series.groupBy("series").agg(F.min("ingestion_timestamp").alias("lo"),
                                          F.max("ingestion_timestamp").alias("hi"))
    width = F.col("hi") - F.col("lo")
    raw_bin = F.when(width > 0, F.floor((F.col("ingestion_timestamp") - F.col("lo")) / width * bins)).otherwise(0)
    counts = (series.join(F.broadcast(ranges), "series")
              .withColumn("bin", F.least(raw_bin, F.lit(bins - 1)).cast("int"))
              .groupBy("series", "bin").agg(F.count(F.lit(1)).alias("message_count")))
    grid = ranges.select("series", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["series", "bin"], "left")
            .select("series", "bin",
                    (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("bin_start_ms"),
                    F.coalesce(F.col("message_count"), F.lit(0)).cast("long").alias("message_count")))


def relative_message_time(times: DataFrame) -> DataFrame:
    """Messages by receipt order with fractional seconds since the first receipt."""
    first = times.agg(F.min("ingestion_timestamp").alias("_first"))
    return (join_one(times, first)
            .select("seq", "event_type", "ingestion_timestamp",
                    ((F.col("ingestion_timestamp") - F.col("_first")) / 1000.0).alias("seconds_since_first"))
            .orderBy("ingestion_timestamp", "seq"))


def event_counts(feed: DataFrame, sizes_s=(5, 10, 30), events=("arr", "dep"), modes=("bus", "tram")) -> DataFrame:
    """Messages per (window size, tumbling window, event type, mode).

    The topic must be an ongoing journey of the event and mode followed by at
    least eight more levels; time is the payload's tst.
    """
    levels = feedsrc.topic_levels(F.col("topic"))
    ev = F.try_element_at(levels, F.lit(6))
    mode = F.try_element_at(levels, F.lit(7))
    rows = feed.filter(F.col("topic").startswith(feedsrc.ONGOING_PREFIX) & ev.isin(*events) & mode.isin(*modes)
                       & (F.size(levels) >= 15)).withColumn("mode", mode)
    parsed = feedsrc.parse_payload(rows)
    typed = parsed.select(F.col("_key").alias("event_type"), "mode",
                          F.try_to_timestamp(F.col("_e.tst")).alias("ts")).filter(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    sized = typed.withColumn("size_s", F.explode(F.array(*[F.lit(s) for s in sizes_s])))
    start_us = F.floor(F.unix_micros("ts") / (F.col("size_s") * 1_000_000)) * F.col("size_s") * 1_000_000
    counted = (sized.withColumn("window_start", F.timestamp_micros(start_us.cast("long")))
               .groupBy("size_s", "window_start", "event_type", "mode")
               .agg(F.count(F.lit(1)).alias("message_count")))
    return counted.select(
        F.col("size_s").cast("int").alias("size_s"), "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.col("size_s").cast("long") * 1_000_000).alias("window_end"),
        "event_type", "mode", "message_count")


def count_descriptions(counts: DataFrame, zone: str = BERLIN) -> DataFrame:
    """'{n} {mode} {arrivals|departures} between HH:mm:ss and HH:mm:ss' in local time."""
    kind = F.when(F.col("event_type") == "dep", F.lit("departures")).otherwise(F.lit("arrivals"))
    fmt = "HH:mm:ss"
    text = F.format_string("%d %s %s between %s and %s", F.col("message_count"), F.col("mode"), kind,
                           F.date_format(F.from_utc_timestamp("window_start", zone), fmt),
                           F.date_format(F.from_utc_timestamp("window_end", zone), fmt))
    return counts.withColumn("description", text)
