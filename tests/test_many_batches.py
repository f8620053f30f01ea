"""Stream jobs give the same final rows however their input is cut into files. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import EPOCH, arrivals, at, positions
from fleetgrid.operators.pooling import pickup_messages
from fleetgrid.operators.profiling import minute_counts
from fleetgrid.sources.feed import classify, normalized, positions as typed_positions
from fleetgrid.sources.tables import FEED_MESSAGES, RECORDINGS, stream_table
from fleetgrid.streaming import jobs, replay

HEADER = ("r1", "broker:1", "/hfp/#", "2026-10-24T20:00:00.000000+00:00")


def message(seq, second, event="arr", key="ARS"):
    moment = (dt.datetime(2026, 10, 24, 20) + dt.timedelta(seconds=second)).isoformat() + "Z"
    topic = f"/hfp/v2/journey/ongoing/{event}/bus/0012/00001/1001/1/Centre/20:00/1/4/60;24/00/00/"
    return (seq, "r1", float(second), topic, 1, 0, '{"%s":{"tst":"%s","oper":12,"veh":1}}' % (key, moment))


def append(spark, base, name, rows, schema):
    """One more file of a table."""
    df = rows if schema is None else spark.createDataFrame(rows, schema)
    df.coalesce(1).write.mode("append").parquet(os.path.join(base, f"{name}.parquet"))


@pytest.fixture
def feed(spark, tmp_path):
    append(spark, tmp_path, "recordings", [HEADER], RECORDINGS)
    return str(tmp_path)


def test_a_late_message_leaves_later_windows_whole(spark, feed):
    append(spark, feed, "feed_messages", [message(i, i) for i in range(200)], FEED_MESSAGES)
    before = {(r.size_s, r.window_start): r.message_count for r in jobs.event_count_job(spark, feed).collect()}
    append(spark, feed, "feed_messages", [message(200, 100)], FEED_MESSAGES)
    after = {(r.size_s, r.window_start): r.message_count for r in jobs.event_count_job(spark, feed).collect()}
    assert before == after and set(n for (s, _), n in after.items() if s == 30) == {30, 20}


def test_replay_delivers_messages_archived_later(spark, feed):
    for first in (0, 10):
        append(spark, feed, "feed_messages", [message(i, i) for i in range(first, first + 10)], FEED_MESSAGES)
        rows = replay.feed_replay_job(spark, feed, skip=2, slice_rows=3).orderBy("replay_index").collect()
        assert [(r.replay_index, r.seq) for r in rows] == [(i - 1, i) for i in range(2, first + 10)]


def test_an_emergency_stop_withdrawn_by_a_later_row_disappears(spark, tmp_path):
    def rows(*values):
        return positions(spark, [dict(seq=q, t=t, speed=v, acc=a) for q, t, v, a in values])

    base = str(tmp_path)
    append(spark, base, "vehicle_positions", rows((1, 0, 12, 1), (2, 2, 8, -3), (3, 4, 0, 0)), None)
    assert jobs.emergency_stop_sql_job(spark, base).count() == 1
    append(spark, base, "vehicle_positions", rows((4, 3, 9, 2)), None)  # speeds up in between, and is on time
    assert jobs.emergency_stop_sql_job(spark, base).count() == 0


def test_a_table_folder_given_as_a_uri_streams_its_rows(spark, feed):
    append(spark, feed, "feed_messages", [message(i, i) for i in range(6)], FEED_MESSAGES)
    query = (stream_table(spark, f"file://{feed}", "feed_messages").writeStream.format("memory")
             .queryName("from_uri").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("from_uri").count() == 6


def test_the_last_full_minute_of_a_long_recording_counts(spark):
    feed = spark.createDataFrame([message(i, i * 60 + 30) for i in range(1500)], FEED_MESSAGES)
    got = minute_counts(feed, spark.createDataFrame([HEADER], RECORDINGS))
    assert got.agg(F.max("minute")).first()[0] == 1439


def test_an_overflowing_heading_reads_as_missing(spark):
    payload = '{"VP":{"tst":"2026-10-24T20:00:00Z","oper":12,"veh":1,"lat":60.1,"long":24.9,"hdg":99999999999,"spd":1,' \
              '"acc":0,"route":"1","dir":"1","oday":"2026-10-24","start":"20:00"}}'
    feed = spark.createDataFrame([(1, payload, "BUS")], "seq long, payload string, vehicle_type string")
    parsed = typed_positions(normalized(classify(feed)))
    assert [r.heading for r in parsed.collect()] == [0]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


@pytest.mark.parametrize("files", [1, 3])
def test_a_late_arrival_gives_its_closed_window_out_again(spark, tmp_path, files):
    rows = arrivals(spark, [dict(seq=q, t=t, scheduled=EPOCH) for q, t in ((1, 20), (2, 312), (3, 295))])
    for n in range(files):
        append(spark, tmp_path, "stop_arrivals", rows if files == 1 else rows.filter(F.col("seq") == n + 1), None)
        got = jobs.delay_distribution_updates(spark, str(tmp_path)).collect()
    closed = [tuple(r[2:]) for r in got if r.window_end == at(310)]
    assert sorted(closed, key=str) == [(3, 0, 4, 4), (None, 0, 0, 0)]
    assert [r.late_seq for r in got if r.window_end != at(310)].count(None) == len(got) - 2
    final = {(r.window_end, r.geocell): tuple(r[2:]) for r in jobs.delay_distribution_job(spark, str(tmp_path)).collect()}
    last = {}
    for r in sorted(got, key=lambda r: r.late_seq or 0):
        last[r.window_end, r.geocell] = tuple(r[3:])
    assert last == final


def test_all_analytics_run_together_and_resume(spark, small):
    first = dict(map(tuple, jobs.analytics_entry_point(spark, small).collect()))
    assert set(first) == set(jobs.LIVE_JOBS) and first["vehicle-distribution"] > 0
    assert dict(map(tuple, jobs.analytics_entry_point(spark, small).collect())) == first


def test_pickup_messages_keep_missing_names(spark):
    pickups = spark.createDataFrame([("Harbour", [("a", None)])], "destination string, orders array<struct<id:string,name:string>>")
    assert pickup_messages(pickups).first()[0] == '{"destination":"Harbour","orders":[{"id":"a","name":null}]}'
