"""Results over a few messages and trips whose values can be worked out by hand. All rows are made up for the tests."""

import datetime as dt
import json
import os

import numpy as np
import pytest

from builders import EPOCH, positions, trips
from fleetgrid.operators.profiling import letter_values
from fleetgrid.plans import recorded_feed
from fleetgrid.sources.tables import FEED_MESSAGES, RECORDINGS


def message(seq, offset, kind="arr", key="ARS", oper=12, at=None, **fields):
    """A message received `offset` seconds after 20:00:00 UTC and sent at second `at`."""
    sent = (EPOCH + dt.timedelta(seconds=offset if at is None else at)).isoformat() + "Z"
    topic = f"/hfp/v2/journey/ongoing/{kind}/bus/0012/00007/1001/1/Centre/20:00/1/4/60;24/00/00/"
    body = {"tst": sent, "oper": oper, "veh": 7, "lat": 60.17, "long": 24.94, "stop": 55, "ttarr": "2026-10-24T20:01:00Z", "ttdep": "2026-10-24T20:02:00Z"}
    return (seq, "r1", float(offset), topic, 1, 0, json.dumps({key: body | fields}))


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("feed"))
    rows = [
        message(1, 10, "ars", at=8), message(2, 20, "dep", "DEP", at=20, stop=56), message(3, 30, "vp", "VP", oper=40, at=29),
        message(4, 70, "ars", at=69, ttarr=None), message(5, 90, "ars", lat=None), message(6, 150, "vp", "VP", oper=3, at=150),
    ]
    spark.createDataFrame(rows, FEED_MESSAGES).write.parquet(os.path.join(base, "feed_messages.parquet"))
    spark.createDataFrame([("r1", "broker:1", "/hfp/#", "2026-10-24T20:00:00.000000+00:00")], RECORDINGS).write.parquet(
        os.path.join(base, "recordings.parquet"))
    return base


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def moment(second):
    return EPOCH + dt.timedelta(seconds=second)


def test_stop_events(spark, feed):
    columns = ("seq", "event_time", "vehicle_type", "operator", "number", "stop", "scheduled_arrival", "scheduled_departure")
    assert rows(recorded_feed.parsed_arrivals(spark, feed), *columns) == [
        (1, moment(8), "BUS", 12, 7, 55, moment(60), moment(120))]
    assert rows(recorded_feed.parsed_departures(spark, feed), *columns) == [(2, moment(20), "BUS", 12, 7, 56, moment(60), moment(120))]
    # no scheduled arrival, no route; a missing coordinate alone drops a message without rejecting it
    assert rows(recorded_feed.feed_rejects(spark, feed), "seq") == [(3,), (4,), (6,)]


def test_times_and_lags(spark, feed):
    start = int(EPOCH.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert rows(recorded_feed.message_times(spark, feed), "seq", "event_type", "ingestion_timestamp", "event_timestamp") == [
        (1, "ars", start + 10_000, start + 8_000), (2, "dep", start + 20_000, start + 20_000), (3, "vp", start + 30_000, start + 29_000)]
    assert rows(recorded_feed.relative_message_time(spark, feed), "seq", "seconds_since_first") == [(1, 0), (2, 10), (3, 20)]
    assert rows(recorded_feed.ingestion_lag(spark, feed), "seq", "lag_ms") == [(1, 2000), (2, 0), (3, 1000), (4, 1000), (5, 0), (6, 0)]
    assert rows(recorded_feed.ingestion_lag_letter_values(spark, feed), "letter", "lower", "upper", "sample_count") == [("M", 500, 500, 6)]


def test_volumes(spark, feed):
    assert rows(recorded_feed.message_rate(spark, feed), "bin_index", "message_count", "messages_per_second") == [(0, 3, 3 / 60), (1, 2, 2 / 60), (2, 1, 1 / 60)]
    assert rows(recorded_feed.recording_summary(spark, feed), "start", "end", "message_count", "mean_rate") == [(moment(0), moment(140), 6, 6 / 140)]
    assert rows(recorded_feed.minute_counts(spark, feed), "minute", "message_count") == [(0, 3), (1, 2)]
    assert rows(recorded_feed.volume_peak(spark, feed), "total", "mean", "peak_count") == [(5, 2.5, 3)]
    assert rows(recorded_feed.hourly_volume(spark, feed), "hour", "message_count") == [(23, 5)]
    assert rows(recorded_feed.operator_census(spark, feed), "operator_count", "min_operator", "max_operator") == [(3, 3, 40)]
    assert rows(recorded_feed.count_descriptions(spark, feed).filter("size_s = 10"), "description") == [
        ("1 bus departures between 22:00:20 and 22:00:30",)]


def test_letter_values_halve_the_tails(spark):
    got = letter_values(spark.range(1, 1001).selectExpr("double(id) as lag_ms")).orderBy("depth").collect()
    assert [(r.letter, r.lower, r.upper) for r in got][:3] == [("M", 500.5, 500.5), ("F", 250.75, 750.25), ("E", 125.875, 875.125)]
    assert len(got) == 6
