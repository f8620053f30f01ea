"""Laws the jobs promise, checked on the tables and on built rows."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import builders as B
from fleetgrid.plans import maps, recorded_feed, telemetry
from fleetgrid.sources import feed as feedsrc
from fleetgrid.sources.tables import FEED_MESSAGES, read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalized_dropped_and_rejected_partition_the_subscription(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    sub = {r.seq for r in recorded_feed.subscribed_feed(spark, base).collect()}
    kept = {r.seq for r in recorded_feed.normalized_feed(spark, base).collect()}
    rejected = {r.seq for r in recorded_feed.feed_rejects(spark, base).collect()}
    assert kept.isdisjoint(rejected) and kept | rejected <= sub
    dropped = sub - kept - rejected
    # every dropped message lacks a usable position
    classified = feedsrc.classify(feedsrc.subscribed(read_table(spark, base, "feed_messages")))
    bad = {r.seq for r in classified.filter(~F.col("_kept") & F.col("reason").isNull()).collect()}
    assert dropped == bad


def test_rejects_name_the_first_failed_test(spark):
    # made-up payloads for the test, some deliberately broken
    topic = "/hfp/v2/journey/ongoing/vp/bus/0012/01234/1001/1/X/10:00/1/4/60;24/19/94/"
    good = '{"VP":{"tst":"2026-10-24T20:00:00.100Z","oper":12,"veh":1,"lat":60.1,"long":24.9,"route":"1001",' \
           '"dir":"1","oday":"2026-10-24","start":"22:00"}}'
    rows = [(1, "r", 1.0, topic, 0, 0, good),
            (2, "r", 1.0, topic, 0, 0, good[:40]),
            (3, "r", 1.0, topic, 0, 0, good.replace('"oper":12', '"oper":"x"')),
            (4, "r", 1.0, topic, 0, 0, good.replace(',"route":"1001"', "")),
            (5, "r", 1.0, topic, 0, 0, good.replace('"lat":60.1', '"lat":0')),
            (6, "r", 1.0, topic, 0, 0, good.replace('"tst":"2026-10-24T20:00:00.100Z"', '"tst":"yesterday"')),
            (7, "r", 1.0, topic, 0, 0, good.replace('{"VP"', '{"XYZ"'))]
    classified = feedsrc.classify(feedsrc.subscribed(spark.createDataFrame(rows, FEED_MESSAGES)))
    reasons = {r.seq: r.reason for r in feedsrc.rejects(classified).collect()}
    assert reasons == {2: "payload is not a JSON object", 3: "oper is not an integer", 4: "missing route",
                       6: "tst is not an ISO-8601 time", 7: "unknown event type"}
    kept = {r.seq: r for r in feedsrc.normalized(classified).collect()}
    assert set(kept) == {1}
    assert kept[1].event_time == dt.datetime(2026, 10, 24, 20, 0, 0, 100000)


def test_parsed_positions_zero_fill_motion(spark):
    topic = "/hfp/v2/journey/ongoing/vp/tram/0012/01234/1001/2/X/10:00/1/4/60;24/19/94/"
    payload = '{"VP":{"tst":"2026-10-24T20:00:00Z","oper":12,"veh":7,"lat":60.1,"long":24.9,"route":"1001",' \
              '"dir":"2","oday":"2026-10-24","start":"22:00","spd":null}}'
    df = spark.createDataFrame([(1, "r", 1.0, topic, 0, 0, payload)], FEED_MESSAGES)
    row = feedsrc.positions(feedsrc.normalized(feedsrc.classify(feedsrc.subscribed(df)))).first()
    assert (row.speed, row.heading, row.acceleration, row.direction, row.vehicle_type) == (0.0, 0, 0.0, True, "TRAM")


def test_envelope_round_trip_is_exact(spark, data_root):
    base = os.path.join(data_root, "odd")
    original = read_table(spark, base, "vehicle_positions").dropDuplicates(["seq"])
    back = telemetry.envelope_round_trip(spark, base)
    assert back.columns == original.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)


def test_scaled_feed_holds_every_row_once_per_copy(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    scaled = recorded_feed.scaled_feed(spark, base)
    n = recorded_feed.normalized_feed(spark, base).count()
    counts = {r.copy: r.n for r in scaled.groupBy("copy").agg(F.count_distinct("seq").alias("n")).collect()}
    assert counts == {0: n, 1: n, 2: n, 3: n}
    ops = scaled.groupBy("copy").agg(F.min("operator").alias("lo")).collect()
    assert sorted(r.copy for r in ops) == [0, 1, 2, 3]
    # copies track copy 0's newest event time within 0.1 s
    seen = scaled.filter("copy = 0").select("seq", F.col("event_time").alias("t0"))
    from pyspark.sql import Window
    newest = seen.select("seq", F.max("t0").over(Window.orderBy("seq")).alias("m"))
    gap = scaled.filter("copy > 0").join(newest, "seq").select(
        F.abs(F.unix_millis("event_time") - F.unix_millis("m")).alias("d"))
    assert gap.agg(F.max("d")).first()[0] < 100


def test_trip_cache_lookups_split_uses_by_idle_time(spark):
    pos = B.positions(spark, [dict(seq=1, t=0), dict(seq=2, t=600), dict(seq=3, t=600 + 21 * 60)])
    from fleetgrid.operators import trips
    from fleetgrid.sources.tables import TRIP_STOPS
    lives = trips.cache_lookups(pos, spark.createDataFrame([], TRIP_STOPS)).orderBy("first_use").collect()
    assert [(r.uses, r.cache_hits, r.resolved) for r in lives] == [(2, 1, False), (1, 0, False)]


def test_map_filters(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    assert maps.significant_flows(spark, base).filter("transition_count <= 2").count() == 0
    assert maps.significant_delays(spark, base).filter("p90 < 0").count() == 0
    live = maps.live_vehicle_view(spark, base)
    newest = telemetry.vehicle_distribution(spark, base).agg(F.max("window_end")).first()[0]
    assert live.filter(F.col("window_end") <= F.lit(newest - dt.timedelta(seconds=10))).count() == 0
    assert live.count() == live.select("geocell").distinct().count() > 0
