"""Documented vectors for the window analytics, delays, trip keys and lookups."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

import builders as B
from fleetgrid.functions.columns import delay_minutes, vehicle_id
from fleetgrid.operators import analytics, trips
from fleetgrid.operators.windows import latest_per_window

X = (60.17, 24.94)
Y = (60.20, 24.80)


def _ms(ts):
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_latest_per_window_keeps_latest_per_key_regardless_of_arrival_order(spark):
    rows = [("foo", 500, 1), ("bar", 1000, 2), ("foo", 1500, 3), ("foobar", 2000, 4), ("bar", 2500, 5)]
    df = spark.createDataFrame([(k, B.EPOCH + dt.timedelta(milliseconds=ms), s) for k, ms, s in reversed(rows)],
                               "key string, ts timestamp, seq long")
    out = latest_per_window(df, ["key"], "ts", "seq", [], 3, 3)
    got = {(r.key, r.seq) for r in out.filter(F.col("window_end") == F.lit(B.at(3))).collect()}
    assert got == {("foo", 3), ("foobar", 4), ("bar", 5)}


def test_null_keys_are_each_kept(spark):
    df = spark.createDataFrame([(None, B.at(0.5), 1), (None, B.at(1.0), 2), (None, B.at(1.5), 3)],
                               "key string, ts timestamp, seq long")
    out = latest_per_window(df, ["key"], "ts", "seq", [], 3, 3)
    assert out.count() == 3


def test_out_of_order_rows_count_once_by_latest_time(spark):
    pos = B.positions(spark, [dict(seq=1, t=3), dict(seq=2, t=1), dict(seq=3, t=2)])
    latest = analytics.latest_positions(pos).filter(F.col("window_end") == F.lit(B.at(5))).collect()
    assert [r.seq for r in latest] == [1]


def test_delay_minutes_vectors(spark):
    day = dt.datetime(2020, 6, 29)
    pairs = [((9, 42, 0), (9, 42, 42), 0), ((10, 42, 0), (10, 45, 0), 3), ((11, 42, 0), (11, 47, 42), 5),
             ((10, 0, 0), (9, 59, 30), -1), ((10, 0, 30), (10, 0, 45), 0)]
    df = spark.createDataFrame([(day.replace(hour=s[0], minute=s[1], second=s[2]),
                                 day.replace(hour=a[0], minute=a[1], second=a[2])) for s, a, _ in pairs],
                               "scheduled timestamp, actual timestamp")
    got = [r.d for r in df.select(delay_minutes("actual", "scheduled").alias("d")).collect()]
    assert got == [e for _, _, e in pairs]


def test_delay_percentiles_nearest_rank(spark):
    # ten arrivals in one cell at 240.5 s, delays 1 to 10 minutes, and one repeated row
    rows = [dict(seq=i, t=240.5, scheduled=B.at(240 - 60 * d)) for i, d in enumerate(range(1, 11))]
    rows.append(dict(rows[-1]))
    out = analytics.delay_distribution(B.arrivals(spark, rows))
    full = [r for r in out.collect() if r.window_end == B.at(300)]
    assert [(r.p50, r.p90, r.p99) for r in full] == [(5, 9, 10)]


def test_nearest_rank_matches_the_formula_for_many_sizes(spark):
    import math
    rows = []
    for n in range(1, 41):
        for k in range(n):
            rows.append((n, (k * 7919) % 23 - 5))
    df = spark.createDataFrame(rows, "g int, v long")
    hist = df.groupBy("g", F.col("v").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    grouped = hist.groupBy("g").agg(F.array_sort(F.collect_list(F.struct("value", "n"))).alias("h"),
                                    F.sum("n").alias("total"))
    got = {r.g: (r.p50, r.p90, r.p99) for r in grouped.select(
        "g", *[analytics.nearest_rank(F.col("h"), F.col("total"), p).alias(f"p{p}") for p in (50, 90, 99)]).collect()}
    for n in range(1, 41):
        vals = sorted((k * 7919) % 23 - 5 for k in range(n))
        assert got[n] == tuple(vals[math.ceil(p * n / 100) - 1] for p in (50, 90, 99))


def test_flow_direction_ties_go_to_the_smaller_cell(spark):
    t = spark.createDataFrame([(B.at(1), 10, 20), (B.at(2), 10, 20), (B.at(3), 10, 30), (B.at(4), 10, 30)],
                              "event_time timestamp, from_cell long, to_cell long")
    out = analytics.flow_direction(t).filter(F.col("window_end") == F.lit(B.at(300))).collect()
    assert [(r.from_cell, r.to_cell, r.transition_count) for r in out] == [(10, 20, 2)]


def test_vehicle_ids_are_distinct_and_unsigned(spark):
    df = spark.createDataFrame([(42, 6938), (43, 6938), (42, 6937), (42, 6938), (1, -1)], "op int, num int")
    ids = [r.v for r in df.select(vehicle_id("op", "num").alias("v")).collect()]
    assert ids[0] == ids[3] and len(set(ids[:3])) == 3
    assert ids[0] == (42 << 32) + 6938 and ids[4] == (1 << 32) + 0xFFFFFFFF


def test_trip_key_vectors(spark):
    pos = B.positions(spark, [
        dict(seq=1, time=dt.datetime(2019, 6, 28, 9, 49, 1, 457000), route="2550", oday="2019-06-28", start="11:57"),
        dict(seq=2, time=dt.datetime(2018, 8, 16, 0, 15, 0, 836000), route="2550", oday="2018-08-15", start="03:10"),
        dict(seq=3, time=dt.datetime(2019, 6, 28, 9, 49, 1), route="2550", oday="2019-06-28", start="bad"),
    ])
    got = {r.seq: r.departure_seconds for r in trips.trip_keys(pos).collect()}
    assert got == {1: 43020, 2: 97800, 3: None}


def test_final_stop_lookup_takes_last_stop_and_drops_misses(spark):
    pos = B.positions(spark, [
        dict(seq=1, time=dt.datetime(2019, 6, 28, 9, 49, 1, 457000), route="2550", oday="2019-06-28", start="11:57",
             direction=True),
        dict(seq=2, time=dt.datetime(2019, 6, 28, 9, 49, 1, 457000), route="1550", oday="2019-06-28", start="11:57"),
    ])
    trip_rows = [("2550", 1, dt.date(2019, 6, 28), 43020, [(41.0, 41.0), (42.0, 42.0)]),
                 ("3550", 1, dt.date(2019, 6, 28), 43020, []),
                 ("4550", 1, dt.date(2019, 6, 28), 43020, None)]
    out = trips.positions_with_final_stop(pos, B.trips(spark, trip_rows)).collect()
    assert [(r.seq, r.final_lat, r.final_lon) for r in out] == [(1, 42.0, 42.0)]


def test_validity_interval_rewrite_equals_full_expansion(spark, data_root):
    import os
    from fleetgrid.operators.windows import latest_per_window_by_expansion
    from fleetgrid.sources.tables import read_table
    for scale in ("sf0.01", "odd"):
        flat = analytics.flat_positions(read_table(spark, os.path.join(data_root, scale), "vehicle_positions"))
        for size in (30, 300):
            a = latest_per_window(flat, ["operator", "number"], "event_time", "seq", ["route", "latitude"], size, 5)
            b = latest_per_window_by_expansion(flat, ["operator", "number"], "event_time", "seq",
                                               ["route", "latitude"], size, 5)
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
