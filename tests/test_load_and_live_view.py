"""The multiplied feed, the load test and the live view as a stream. All rows are made up for the tests."""

import os

from builders import at, positions
from fleetgrid.operators.serving import live_view
from fleetgrid.sources.tables import FEED_MESSAGES, read_table
from fleetgrid.streaming import jobs
from fleetgrid.streaming.live_view import live_vehicle_view_job
from fleetgrid.streaming.load_test import multiplied, replay_load_test


def test_copies_are_vehicles_of_their_own(spark):
    payloads = ['{"VP":{"oper": 12,"veh":1}}', "not JSON", None]
    feed = spark.createDataFrame([(i, "r1", 0.5, "/t", 1, 0, p) for i, p in enumerate(payloads)], FEED_MESSAGES)
    got = [(r.seq, r.payload) for r in multiplied(feed, 2).orderBy("seq").collect()]
    assert got == [(0, '{"VP":{"oper":12,"veh":1}}'), (1, '{"VP":{"oper":100012,"veh":1}}'),
                   (2, "not JSON"), (3, "not JSON"), (4, None), (5, None)]


def test_load_test_reports_every_job(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = {r.job: r for r in replay_load_test(spark, base, multiples=(2,)).collect()}
    assert set(rows) == {"ingestion", "all", *jobs.LIVE_JOBS}
    assert rows["ingestion"].input_rows == rows["all"].input_rows == 2 * read_table(spark, base, "feed_messages").count()
    assert 0 < rows["flow-direction"].input_rows == rows["vehicle-distribution"].input_rows
    assert all(r.seconds > 0 for r in rows.values())


def test_live_view_replaces_and_expires_counts(spark, tmp_path):
    def arrive(*rows):
        table = os.path.join(tmp_path, "vehicle_positions.parquet")
        positions(spark, [dict(seq=s, t=t, number=n, lat=lat) for s, t, n, lat in rows]).coalesce(1).write.mode("append").parquet(table)
        return sorted((r.window_end, r.vehicle_count) for r in live_vehicle_view_job(spark, str(tmp_path)).collect())

    # two vehicles in one cell, one in another; windows of 30 s end every 5 s
    assert arrive((1, 0, 1, 60.1), (2, 1, 2, 60.1), (3, 2, 3, 60.3)) == [(at(30), 1), (at(30), 2)]
    # 7 s later one cell has a newer count, the other's is 5 s old and stays
    assert arrive((4, 7, 1, 60.1)) == [(at(30), 1), (at(35), 1)]
    # a minute later nothing of the first cells is left
    assert arrive((5, 70, 4, 60.5)) == [(at(100), 1)]


def test_live_view_equals_the_view_of_all_results(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    columns = ["geocell", "window_end", "vehicle_count"]
    expected = live_view(jobs.vehicle_distribution_job(spark, base), "geocell").select(*columns).collect()
    got = live_vehicle_view_job(spark, base).select(*columns).collect()
    assert sorted(got) == sorted(expected) and got
