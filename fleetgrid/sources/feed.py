"""The raw vehicle feed: recordings, subscription, parsing and typed topics.

A recorded message is (recording, offset, MQTT topic, qos, retain, JSON payload).
The payload is a JSON object with a single key, the upper-case event type,
whose value carries the event's fields. Parsing keeps every field as text and
casts with try_* functions, so malformed messages become rejects with a reason
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.operators.trips import broadcast_if_small

ONGOING_PREFIX = "/hfp/v2/journey/ongoing/"
SUBSCRIBED_EVENTS = ("vp", "ars", "dep")
SUBSCRIBED_MODES = ("bus", "tram", "train")

# Fields of a feed event, all read as text.
EVENT_FIELDS = ["tst", "oper", "veh", "lat", "long", "spd", "hdg", "acc", "route", "dir", "oday", "start",
                "loc", "stop", "ttarr", "ttdep"]
PAYLOAD_SCHEMA = T.MapType(T.StringType(), T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS]))

# Fields each event type needs beyond time and vehicle.
REQUIRED_FIELDS = {"vp": ("route", "dir", "oday", "start"), "ars": ("stop", "ttarr", "ttdep"),
                   "dep": ("stop", "ttarr", "ttdep")}

TOPIC_OF_EVENT = {"vp": "input.vehicle-position", "ars": "input.arrival", "dep": "input.departure"}


def start_instant(start_time: Column) -> Column:
    """The header's ISO-8601 start time as a timestamp."""
    return F.try_to_timestamp(start_time)


def receipt_time(start_time: Column, offset_s: Column) -> Column:
    """Recording start truncated to whole seconds plus the line's offset."""
    start_s = F.unix_seconds(start_instant(start_time))
    return F.timestamp_micros(start_s * 1_000_000 + F.round(offset_s * 1_000_000).cast("long"))


def with_receipt_times(feed: DataFrame, recordings: DataFrame) -> DataFrame:
    """Feed messages joined to their recording header, with received_at.

    Recording headers are one row per recording file, so they are broadcast
    after a size check. Messages of a recording without a header are left out.
    """
    headers = broadcast_if_small(recordings.select("recording_id", "broker", "topics", "start_time"))
    return (feed.join(headers, on="recording_id", how="inner")
            .withColumn("received_at", receipt_time(F.col("start_time"), F.col("offset_s"))))


def topic_levels(topic: Column) -> Column:
    return F.split(topic, "/")


def subscribed(feed: DataFrame, events: Sequence[str] = SUBSCRIBED_EVENTS,
               modes: Sequence[str] = SUBSCRIBED_MODES) -> DataFrame:
    """Messages on ongoing-journey topics of the given event types and modes.

    Adds event_level (the topic's event level) and vehicle_type (mode, upper case).
    """
    levels = topic_levels(F.col("topic"))
    event = F.try_element_at(levels, F.lit(6))
    mode = F.try_element_at(levels, F.lit(7))
    return (feed.filter(F.col("topic").startswith(ONGOING_PREFIX) & event.isin(*events) & mode.isin(*modes))
            .withColumn("event_level", event)
            .withColumn("vehicle_type", F.upper(mode)))


def parse_payload(df: DataFrame) -> DataFrame:
    """Adds `_type` (first payload key), `_key` (lower-cased) and `_e` (its fields as text)."""
    first = F.slice(F.map_entries(F.from_json(F.col("payload"), PAYLOAD_SCHEMA)), 1, 1)
    # filters are not pushed through a generator, so each message is parsed once
    return (df.select("*", F.explode_outer(first).alias("_entry"))
            .withColumn("_type", F.col("_entry.key"))
            .withColumn("_key", F.lower("_entry.key"))
            .withColumn("_e", F.col("_entry.value"))
            .drop("_entry"))


def _is_integer_text(c: Column) -> Column:
    return c.rlike(r"^-?[0-9]+$") & c.try_cast("int").isNotNull()


def event_instant(text: Column) -> Column:
    """An ISO-8601 UTC time cut to whole milliseconds; null when not a time."""
    return F.date_trunc("millisecond", F.try_to_timestamp(text))


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Adds `reason`: the first failed parsing test, or null for a good message."""
    e = F.col("_e")
    need = F.lit(None).cast("string")
    for key, fields in reversed(list(REQUIRED_FIELDS.items())):
        missing = F.lit(None).cast("string")
        for f in reversed(fields):
            missing = F.when(e[f].isNull(), F.lit(f"missing {f}")).otherwise(missing)
        need = F.when(F.col("_key") == key, missing).otherwise(need)
    reason = (F.when(F.col("_type").isNull(), F.lit("payload is not a JSON object"))
              .when(~F.col("_key").isin(*REQUIRED_FIELDS), F.lit("unknown event type"))
              .when(e["tst"].isNull(), F.lit("missing tst"))
              .when(event_instant(e["tst"]).isNull(), F.lit("tst is not an ISO-8601 time"))
              .when(e["oper"].isNull(), F.lit("missing oper"))
              .when(~_is_integer_text(e["oper"]), F.lit("oper is not an integer"))
              .when(e["veh"].isNull(), F.lit("missing veh"))
              .when(~_is_integer_text(e["veh"]), F.lit("veh is not an integer"))
              .otherwise(need))
    return df.withColumn("reason", reason)


def _has_position(e: Column) -> Column:
    lat = e["lat"].try_cast("double")
    lon = e["long"].try_cast("double")
    return lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)


def classify(subscribed_feed: DataFrame) -> DataFrame:
    """Parsed subscribed messages with `reason` and `_kept` (good and positioned)."""
    checked = with_reject_reason(parse_payload(subscribed_feed))
    return checked.withColumn("_kept", F.col("reason").isNull() & _has_position(F.col("_e")))


def rejects(classified: DataFrame) -> DataFrame:
    """(seq, reason) of every message that cannot become a typed event."""
    return classified.filter(F.col("reason").isNotNull()).select("seq", "reason")


def normalized(classified: DataFrame) -> DataFrame:
    """Common event rows of good messages with a position; keeps `_e` for typing."""
    e = F.col("_e")
    return classified.filter(F.col("_kept")).select(
        "*",
        F.col("_key").alias("event_type"),
        event_instant(e["tst"]).alias("event_time"),
        e["oper"].try_cast("int").alias("operator"),
        e["veh"].try_cast("int").alias("number"),
        e["lat"].try_cast("double").cast("float").alias("latitude"),
        e["long"].try_cast("double").cast("float").alias("longitude"),
    )


NORMALIZED_COLUMNS = ["seq", "event_type", "event_time", "vehicle_type", "operator", "number", "latitude", "longitude"]
COMMON_COLUMNS = ["seq", "event_time", "vehicle_type", "operator", "number", "latitude", "longitude"]


def positions(normalized_feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed vehicle positions; missing heading, speed and acceleration read as 0."""
    e = F.col("_e")
    return normalized_feed.filter(F.col("event_type") == "vp").select(
        *COMMON_COLUMNS, *keep,
        e["route"].alias("route_id"),
        (e["dir"] != "1").alias("direction"),
        e["oday"].alias("operating_day"),
        e["start"].alias("departure_time"),
        F.coalesce(e["hdg"].try_cast("double").try_cast("int"), F.lit(0)).alias("heading"),
        F.coalesce(e["spd"].try_cast("double").cast("float"), F.lit(0.0).cast("float")).alias("speed"),
        F.coalesce(e["acc"].try_cast("double").cast("float"), F.lit(0.0).cast("float")).alias("acceleration"),
    )


def stop_events(normalized_feed: DataFrame, event_type: str, keep: Sequence[str] = ()) -> DataFrame:
    """Typed arrivals ("ars") or departures ("dep") with scheduled times."""
    e = F.col("_e")
    return normalized_feed.filter(F.col("event_type") == event_type).select(
        *COMMON_COLUMNS, *keep,
        e["stop"].try_cast("double").try_cast("int").alias("stop"),
        F.try_to_timestamp(e["ttarr"]).alias("scheduled_arrival"),
        F.try_to_timestamp(e["ttdep"]).alias("scheduled_departure"),
    )


def typed_topic_rows(normalized_feed: DataFrame) -> DataFrame:
    """One row per kept message with its typed topic name."""
    topic = F.col("event_type")
    for key, name in TOPIC_OF_EVENT.items():
        topic = F.when(F.col("event_type") == key, F.lit(name)).otherwise(topic)
    return normalized_feed.withColumn("topic", topic)


def to_typed_positions(typed_positions: DataFrame, received_at: str = "received_at") -> DataFrame:
    """Parsed positions in the vehicle_positions topic schema."""
    return typed_positions.select(
        "seq", "event_time", F.col(received_at).alias("ingestion_time"),
        F.struct(F.col("vehicle_type").alias("type"), "operator", "number").alias("vehicle"),
        F.struct(F.col("route_id").alias("id"), "direction", "operating_day", "departure_time").alias("route"),
        "latitude", "longitude", "heading", "speed", "acceleration")


def to_typed_stop_events(typed_events: DataFrame, received_at: str = "received_at") -> DataFrame:
    """Parsed arrivals or departures in the stop topic schema."""
    return typed_events.select(
        "seq", "event_time", F.col(received_at).alias("ingestion_time"),
        F.struct(F.col("vehicle_type").alias("type"), "operator", "number").alias("vehicle"),
        "latitude", "longitude", "stop", "scheduled_arrival", "scheduled_departure")
