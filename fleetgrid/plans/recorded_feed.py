"""Jobs over recorded raw feeds: ingestion into typed topics and feed profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.operators import analytics, profiling
from fleetgrid.sources import feed as feedsrc
from fleetgrid.sources.tables import read_table


def _feed(spark, base_dir):
    return read_table(spark, base_dir, "feed_messages")


def _recordings(spark, base_dir):
    return read_table(spark, base_dir, "recordings")


def _classified(spark, base_dir) -> DataFrame:
    return feedsrc.classify(feedsrc.subscribed(_feed(spark, base_dir)))


def recording_receipt_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recorded message with its recording header and receipt time."""
    return feedsrc.with_receipt_times(_feed(spark, base_dir), _recordings(spark, base_dir)).select(
        "seq", "recording_id", "broker", "topics", "received_at", "topic", "qos", "retain", "payload")


def subscribed_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages on ongoing-journey topics of the subscribed events and modes."""
    return feedsrc.subscribed(_feed(spark, base_dir)).select("seq", "event_level", "vehicle_type")


def normalized_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common event rows of parseable, positioned subscribed messages."""
    return feedsrc.normalized(_classified(spark, base_dir)).select(*feedsrc.NORMALIZED_COLUMNS)


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribed messages that cannot become typed events, with the first failed test."""
    return feedsrc.rejects(_classified(spark, base_dir))


def parsed_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed vehicle positions parsed from VP messages."""
    return feedsrc.positions(feedsrc.normalized(_classified(spark, base_dir)))


def parsed_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed stop arrivals parsed from ARS messages."""
    return feedsrc.stop_events(feedsrc.normalized(_classified(spark, base_dir)), "ars")


def parsed_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed stop departures parsed from DEP messages."""
    return feedsrc.stop_events(feedsrc.normalized(_classified(spark, base_dir)), "dep")


def ingested_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept messages with receipt time and typed topic (payload fields kept in `_e`)."""
    timed = feedsrc.with_receipt_times(feedsrc.subscribed(_feed(spark, base_dir)), _recordings(spark, base_dir))
    return feedsrc.typed_topic_rows(feedsrc.normalized(feedsrc.classify(timed)))


def ingest_recorded_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded raw feed to typed topic rows (rejects are kept apart)."""
    return ingested_feed(spark, base_dir).select(
        "seq", "topic", "event_time", "received_at", "vehicle_type", "operator", "number", "latitude", "longitude")


def feed_vehicle_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the recording, then vehicles per cell in 30 s windows by 5 s."""
    rows = ingested_feed(spark, base_dir)
    positions = feedsrc.to_typed_positions(feedsrc.positions(rows.filter(F.col("topic") == "input.vehicle-position"), keep=["received_at"]))
    return analytics.vehicle_distribution(positions)


def feed_delay_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest arrivals from the recording, then delay percentiles per cell.

    Every ingested message counts here, re-delivered copies included, since
    each copy has its own seq.
    """
    rows = ingested_feed(spark, base_dir)
    arrivals = feedsrc.to_typed_stop_events(feedsrc.stop_events(rows.filter(F.col("topic") == "input.arrival"), "ars", keep=["received_at"]))
    return analytics.delay_distribution(arrivals, dedupe=False)


def event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival and departure messages per type and mode in tumbling 5, 10, 30 s windows."""
    return profiling.event_counts(_feed(spark, base_dir))


def count_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A human-readable line for each event count."""
    return profiling.count_descriptions(profiling.event_counts(_feed(spark, base_dir))).select(
        "size_s", "window_start", "event_type", "mode", "description")


def message_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per 60 s bin of each recording, from its first message."""
    return profiling.message_rate(_feed(spark, base_dir))


def recording_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recording: broker, topics, start, end, total and mean rate."""
    return profiling.recording_summary(_feed(spark, base_dir), _recordings(spark, base_dir))


def minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per minute since each recording's start."""
    return profiling.minute_counts(_feed(spark, base_dir), _recordings(spark, base_dir))


def hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per local hour of day in Europe/Helsinki."""
    return profiling.hourly_volume(minute_counts(spark, base_dir))


def volume_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, mean and busiest minute per recording."""
    return profiling.volume_peak(minute_counts(spark, base_dir))


def operator_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct operators in ongoing VP, ARS and DEP messages."""
    return profiling.operator_census(_feed(spark, base_dir))


def message_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt and event times (ms) of ongoing VP/ARS/DEP messages in the first minute."""
    return profiling.message_times(_feed(spark, base_dir), _recordings(spark, base_dir), until_s=60.0)


def _all_times(spark, base_dir):
    return profiling.message_times(_feed(spark, base_dir), _recordings(spark, base_dir), until_s=None)


def ingestion_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt minus event time (ms) of every ongoing VP/ARS/DEP message."""
    return profiling.ingestion_lag(_all_times(spark, base_dir))


def ingestion_lag_letter_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Letter values (median, fourths, eighths, ...) of the ingestion lag."""
    return profiling.letter_values(profiling.ingestion_lag(_all_times(spark, base_dir)))


def volume_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """180-bin histogram of receipt time per event type and overall."""
    return profiling.volume_histogram(_all_times(spark, base_dir))


def relative_message_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-minute messages in receipt order with seconds since the first receipt."""
    return profiling.relative_message_time(message_times(spark, base_dir))


def scaled_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four interleaved copies of the normalized feed with shifted operators."""
    from fleetgrid.operators.scaling import scale_feed
    return scale_feed(normalized_feed(spark, base_dir), factor=4, skip=0)


# Reference SQL (DuckDB dialect) over the same tables, stating what a query returns.

RECEIPT_US = ("(CAST(floor(epoch(CAST(r.start_time AS TIMESTAMPTZ))) AS BIGINT) * 1000000"
              " + CAST(round(f.offset_s * 1000000) AS BIGINT))")

RECORDING_RECEIPT_TIMES_SQL = f"""
SELECT f.seq, f.recording_id, r.broker, r.topics, make_timestamp({RECEIPT_US}) AS received_at,
       f.topic, f.qos, f.retain, f.payload
FROM feed_messages f JOIN recordings r USING (recording_id)
"""

SUBSCRIBED_FEED_SQL = """
SELECT seq, split_part(topic, '/', 6) AS event_level, upper(split_part(topic, '/', 7)) AS vehicle_type
FROM feed_messages
WHERE starts_with(topic, '/hfp/v2/journey/ongoing/')
  AND split_part(topic, '/', 6) IN ('vp', 'ars', 'dep') AND split_part(topic, '/', 7) IN ('bus', 'tram', 'train')
"""

MESSAGE_RATE_SQL = """
WITH b AS (
  SELECT recording_id,
         CAST(floor((offset_s - min(offset_s) OVER (PARTITION BY recording_id)) / 60.0) AS BIGINT) AS bin_index
  FROM feed_messages
)
SELECT recording_id, bin_index, count(*) AS message_count, count(*) / 60.0 AS messages_per_second
FROM b GROUP BY ALL
"""

RECORDING_SUMMARY_SQL = """
WITH s AS (
  SELECT recording_id, count(*) AS message_count, max(offset_s) - min(offset_s) AS span
  FROM feed_messages GROUP BY recording_id
)
SELECT s.recording_id, r.broker, r.topics, CAST(r.start_time AS TIMESTAMPTZ) AS start,
       make_timestamp(epoch_us(CAST(r.start_time AS TIMESTAMPTZ)) + CAST(round(s.span) AS BIGINT) * 1000000) AS "end",
       s.message_count, CASE WHEN s.span > 0 THEN s.message_count / s.span END AS mean_rate
FROM s JOIN recordings r USING (recording_id)
"""

MINUTE_COUNTS_SQL = """
WITH m AS (
  SELECT recording_id, CAST(greatest(ceil(offset_s / 60) - 1, 0) AS INTEGER) AS minute FROM feed_messages
), c AS (
  SELECT recording_id, minute, count(*) AS message_count FROM m GROUP BY ALL
)
SELECT c.recording_id, c.minute,
       CAST(floor(epoch(CAST(r.start_time AS TIMESTAMPTZ))) + 60 * c.minute AS DOUBLE) AS minute_start,
       c.message_count
FROM c JOIN recordings r USING (recording_id)
WHERE c.minute < 1440 AND c.minute < (SELECT max(minute) FROM c c2 WHERE c2.recording_id = c.recording_id)
"""

HOURLY_VOLUME_SQL = f"""
SELECT CAST(hour(timezone('Europe/Helsinki', to_timestamp(minute_start))) AS INTEGER) AS hour,
       sum(message_count) AS message_count
FROM ({MINUTE_COUNTS_SQL}) GROUP BY 1
"""

VOLUME_PEAK_SQL = f"""
WITH m AS ({MINUTE_COUNTS_SQL}),
t AS (SELECT recording_id, sum(message_count) AS total, avg(message_count) AS mean FROM m GROUP BY recording_id),
p AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY recording_id
                                                 ORDER BY message_count DESC, minute_start) = 1)
SELECT t.recording_id, t.total, t.mean, p.minute_start AS peak_minute_start, p.message_count AS peak_count
FROM t JOIN p USING (recording_id)
"""

_FIRST_KEY = "CASE WHEN json_valid(payload) THEN json_keys(payload)[1] END"

OPERATOR_CENSUS_SQL = f"""
WITH k AS (
  SELECT payload, {_FIRST_KEY} AS key FROM feed_messages WHERE starts_with(topic, '/hfp/v2/journey/ongoing')
), o AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(payload, '$."' || key || '".oper') AS INTEGER) AS op
  FROM k WHERE key IN ('VP', 'ARS', 'DEP')
    AND regexp_full_match(json_extract_string(payload, '$."' || key || '".oper'), '-?[0-9]+')
)
SELECT coalesce(list_sort(list(op)), []) AS operators, count(op) AS operator_count,
       min(op) AS min_operator, max(op) AS max_operator
FROM o WHERE op IS NOT NULL
"""

_TIMES_BODY = f"""
  SELECT f.seq, lower({_FIRST_KEY.replace('payload', 'f.payload')}) AS event_type,
         {RECEIPT_US} / 1000.0 AS ingestion_timestamp,
         epoch_us(TRY_CAST(json_extract_string(f.payload, '$."' || {_FIRST_KEY.replace('payload', 'f.payload')}
                                               || '".tst') AS TIMESTAMPTZ)) / 1000.0 AS event_timestamp,
         {_FIRST_KEY.replace('payload', 'f.payload')} AS key, f.offset_s
  FROM feed_messages f JOIN recordings r USING (recording_id)
  WHERE starts_with(f.topic, '/hfp/v2/journey/ongoing')
"""

MESSAGE_TIMES_SQL = f"""
SELECT seq, event_type, ingestion_timestamp, event_timestamp FROM ({_TIMES_BODY})
WHERE key IN ('VP', 'ARS', 'DEP') AND offset_s < 60
"""

ALL_MESSAGE_TIMES_SQL = f"""
SELECT seq, event_type, ingestion_timestamp, event_timestamp FROM ({_TIMES_BODY})
WHERE key IN ('VP', 'ARS', 'DEP')
"""

INGESTION_LAG_SQL = f"""
SELECT seq, event_type, ingestion_timestamp - event_timestamp AS lag_ms FROM ({ALL_MESSAGE_TIMES_SQL})
"""

VOLUME_HISTOGRAM_SQL = f"""
WITH t AS ({ALL_MESSAGE_TIMES_SQL}),
s AS (SELECT event_type AS series, ingestion_timestamp AS x FROM t
      UNION ALL SELECT 'all', ingestion_timestamp FROM t),
r AS (SELECT series, min(x) AS lo, max(x) AS hi FROM s GROUP BY series),
c AS (
  SELECT s.series, CAST(least(CASE WHEN r.hi > r.lo THEN floor((s.x - r.lo) / (r.hi - r.lo) * 180) ELSE 0 END, 179)
                        AS INTEGER) AS bin, count(*) AS n
  FROM s JOIN r USING (series) GROUP BY ALL
),
g AS (SELECT series, lo, hi, CAST(unnest(range(0, 180)) AS INTEGER) AS bin FROM r)
SELECT g.series, g.bin, g.lo + g.bin * (g.hi - g.lo) / 180 AS bin_start_ms, coalesce(c.n, 0) AS message_count
FROM g LEFT JOIN c USING (series, bin)
"""

RELATIVE_MESSAGE_TIME_SQL = f"""
WITH t AS ({MESSAGE_TIMES_SQL})
SELECT seq, event_type, ingestion_timestamp,
       (ingestion_timestamp - min(ingestion_timestamp) OVER ()) / 1000.0 AS seconds_since_first
FROM t ORDER BY ingestion_timestamp, seq
"""

EVENT_COUNTS_SQL = f"""
WITH m AS (
  SELECT lower({_FIRST_KEY}) AS event_type, split_part(topic, '/', 7) AS mode,
         TRY_CAST(json_extract_string(payload, '$."' || {_FIRST_KEY} || '".tst') AS TIMESTAMPTZ) AS ts
  FROM feed_messages
  WHERE starts_with(topic, '/hfp/v2/journey/ongoing/') AND split_part(topic, '/', 6) IN ('arr', 'dep')
    AND split_part(topic, '/', 7) IN ('bus', 'tram') AND len(string_split(topic, '/')) >= 15
), s AS (
  SELECT m.*, z.size_s FROM m, (VALUES (5), (10), (30)) z(size_s) WHERE ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT CAST(size_s AS INTEGER) AS size_s,
       make_timestamp((epoch_us(ts) // (size_s * 1000000)) * size_s * 1000000) AS window_start,
       make_timestamp((epoch_us(ts) // (size_s * 1000000)) * size_s * 1000000 + size_s * 1000000) AS window_end,
       event_type, mode, count(*) AS message_count
FROM s GROUP BY ALL
"""

COUNT_DESCRIPTIONS_SQL = f"""
SELECT size_s, window_start, event_type, mode,
       printf('%d %s %s between %s and %s', message_count, mode,
              CASE WHEN event_type = 'dep' THEN 'departures' ELSE 'arrivals' END,
              strftime(timezone('Europe/Berlin', CAST(window_start AS TIMESTAMP) AT TIME ZONE 'UTC'), '%H:%M:%S'),
              strftime(timezone('Europe/Berlin', CAST(window_end AS TIMESTAMP) AT TIME ZONE 'UTC'), '%H:%M:%S'))
         AS description
FROM ({EVENT_COUNTS_SQL})
"""
