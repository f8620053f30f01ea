"""Property tests: random small inputs (made up by Hypothesis) against brute-force models."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import builders as B
from fleetgrid.operators import analytics

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# (vehicle, step in half seconds, speed, acceleration); equal times happen on purpose
motion = st.lists(st.tuples(st.integers(1, 2), st.integers(0, 3), st.sampled_from([0.0, 0.5, 5.0, 10.0, 12.0]),
                            st.sampled_from([-2.0, -0.5, 0.0, 1.0])), min_size=3, max_size=40)


# (destination, step in tenths of a second, re-send flag)
order_rows = st.lists(st.tuples(st.sampled_from(["A", "B", "b", None]), st.integers(0, 40), st.booleans()),
                      min_size=1, max_size=40)


positions_st = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 70_000), st.sampled_from([0, 1, 2])),
                        min_size=1, max_size=30)
CELLS = [(60.17, 24.94), (60.20, 24.80), (60.25, 25.10)]


@SETTINGS
@given(positions_st)
def test_window_counts_sum_to_distinct_vehicles(spark, rows):
    built = [dict(seq=n + 1, time=B.EPOCH + dt.timedelta(milliseconds=ms), t=0, number=veh,
                  lat=CELLS[c][0], lon=CELLS[c][1]) for n, (veh, ms, c) in enumerate(rows)]
    pos = B.positions(spark, built)
    counts = analytics.vehicle_distribution(pos).groupBy("window_end").agg(F.sum("vehicle_count").alias("n"))
    distinct = {}
    for r in built:
        ms = int((r["time"] - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        for end in range((ms // 5000 + 1) * 5000, ms + 30_001, 5000):
            distinct.setdefault(end, set()).add(r["number"])
    got = {int((r.window_end - dt.datetime(1970, 1, 1)).total_seconds() * 1000): r.n for r in counts.collect()}
    assert got == {e: len(v) for e, v in distinct.items()}
