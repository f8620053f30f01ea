"""Per-vehicle ordered operators: patterns, transitions, pooling, late rows."""

import os

import numpy as np
import pandas as pd
import pytest

import builders as B
from fleetgrid.operators import patterns, pooling, transitions
from fleetgrid.operators.late import label_late_rows


def _stops(spark, rows, strict, start_seq=1):
    pos = B.positions(spark, [dict(seq=start_seq + i, t=t, speed=s, acc=a) for i, (s, a, t) in enumerate(rows)])
    return [(r.stop_seq, r.speed_diff, r.max_deceleration)
            for r in patterns.emergency_stops(pos, strict=strict).orderBy("stop_seq").collect()]


def test_probe_triple_matches_both_readings(spark):
    rows = [(12, 3, 0.000), (10, -1, 0.001), (0, 3, 0.002)]
    assert _stops(spark, rows, False) == [(3, 12.0, -1.0)]
    assert _stops(spark, rows, True) == [(3, 12.0, -1.0)]


def test_relaxed_skips_non_braking_rows_strict_does_not(spark):
    rows = [(12, 0, 0), (8, -4, 1), (8, 0, 2), (3, -5, 3), (0, 0, 4)]
    assert _stops(spark, rows, False) == [(5, 12.0, -5.0)]
    assert _stops(spark, rows, True) == []


def test_relaxed_ends_early_strict_ends_at_first_non_braking_row(spark):
    rows = [(12, 0, 0), (7, -5, 1), (0, -7, 2), (0, 0, 3)]
    assert _stops(spark, rows, False) == [(3, 12.0, -5.0)]
    assert _stops(spark, rows, True) == [(4, 12.0, -7.0)]


def test_span_must_be_under_ten_seconds(spark):
    assert _stops(spark, [(12, 0, 0), (5, -7, 5), (0, 0, 10)], False) == []


def test_matches_do_not_overlap(spark):
    # two cruising starts share one stop; only the earliest start counts, then the next match after it
    rows = [(12, 0, 0), (11, -1, 1), (10, -1, 2), (0, 0, 3), (12, 0, 4), (6, -3, 5), (0, 0, 6)]
    assert _stops(spark, rows, False) == [(4, 12.0, -1.0), (7, 12.0, -3.0)]


def test_matches_across_an_hour_boundary(spark):
    base = 3600 - 2
    rows = [(12, 0, base), (8, -2, base + 1), (5, -2, base + 2), (0, 1, base + 3)]
    assert _stops(spark, rows, False) == [(4, 12.0, -2.0)]


def test_pooling_example(spark):
    orders = B.orders(spark, [dict(seq=i + 1, t=t, id=f"o{t}", name=f"n{t}", destination="Kamppi")
                              for i, t in enumerate([0, 1, 2, 3, 7, 8])])
    got = [([o.id for o in r.orders], (r.pickup_time - B.EPOCH).total_seconds(), r.rider_count)
           for r in pooling.pool_orders(orders).orderBy("pickup_time").collect()]
    assert got == [(["o0", "o1", "o2"], 2.0, 3), (["o3", "o7"], 8.0, 2), (["o8"], 13.0, 1)]


def test_pooling_with_one_rider_per_pickup(spark):
    orders = B.orders(spark, [dict(seq=i + 1, t=t, id=f"o{t}", name=f"n{t}", destination="Kamppi")
                              for i, t in enumerate([0, 1, 7])])
    got = [([o.id for o in r.orders], (r.pickup_time - B.EPOCH).total_seconds())
           for r in pooling.pool_orders(orders, max_riders=1).orderBy("pickup_time").collect()]
    assert got == [(["o0"], 0.0), (["o1"], 1.0), (["o7"], 7.0)]


def test_pooling_ignores_resent_orders_and_null_destinations(spark):
    orders = B.orders(spark, [dict(seq=1, t=0, id="a", destination="X"), dict(seq=2, t=1, id="a", destination="X"),
                              dict(seq=3, t=1, id="b", destination=None), dict(seq=4, t=2, id="c", destination="x")])
    got = sorted((r.destination, [o.id for o in r.orders]) for r in pooling.pool_orders(orders).collect())
    assert got == [("X", ["a"]), ("x", ["c"])]


def test_pooling_across_tiny_blocks_keeps_the_greedy_phase(spark):
    # orders one second apart: pickups of three, whose phase must carry across every block edge
    orders = B.orders(spark, [dict(seq=i + 1, t=i, id=f"o{i}", name=f"n{i}", destination="Pasila")
                              for i in range(10)])
    got = [[o.id for o in r.orders]
           for r in pooling.pool_orders(orders, block_rows=2, chunk_s=4).orderBy("pickup_time").collect()]
    assert got == [["o0", "o1", "o2"], ["o3", "o4", "o5"], ["o6", "o7", "o8"], ["o9"]]


def test_late_split_example(spark):
    times = [1, 2, 3, 4, 5, 6, 2, 2, 7, 2]
    pos = B.positions(spark, [dict(seq=i + 1, time=B.EPOCH.replace(hour=0, minute=0) + pd.Timedelta(seconds=t)
                                   .to_pytimedelta(), t=t) for i, t in enumerate(times)])
    # windows are epoch-aligned: shift the rows onto a 3 s boundary
    rows = {r.seq: r.too_late for r in label_late_rows(pos).collect()}
    assert [s for s, late in sorted(rows.items()) if late] == [10]


def test_overlapping_candidates_across_an_hour_boundary_keep_only_the_first(spark):
    rows = [(12, 0, 3598), (11, -1, 3599), (12, -1, 3600.5), (5, -2, 3601), (0, 0, 3601.5)]
    assert _stops(spark, rows, False) == [(5, 12.0, -2.0)]
