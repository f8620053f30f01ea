"""Analyses that run together read, label and stage the positions once. All rows are made up for the tests."""

import glob
import os

import pandas as pd
from pyspark.sql import functions as F

from builders import arrivals, at, positions
from fleetgrid.sources.tables import TRIP_STOPS
from fleetgrid.streaming import jobs
from fleetgrid.streaming.keyed import packed, unpacked
from fleetgrid.streaming.runner import job_folder
from test_many_batches import append


def test_packed_rows_keep_all_values_of_a_key(spark):
    rows = [(n % 3 or None, n % 2 or None, n, float(n) if n % 5 else None, f"t{n}" if n % 4 else None) for n in range(60)]
    whole = spark.createDataFrame(rows, "operator int, number int, seq long, speed float, kind string").coalesce(2)
    few = packed(whole, ["operator", "number"]).toPandas()
    assert len(few) < 20
    got = []
    for _, row in few.iterrows():
        key = tuple(None if pd.isna(row[k]) else int(row[k]) for k in ("operator", "number"))
        seq, speed, kind = unpacked(iter([row.to_frame().T]), ["seq", "speed", "kind"])
        got += [(*key, s, None if pd.isna(v) else v, k) for s, v, k in zip(seq.tolist(), speed.tolist(), kind.tolist())]
    assert sorted(got, key=lambda row: row[2]) == rows


def test_positions_are_staged_once_and_late_ones_change_nothing(spark, tmp_path):
    base = str(tmp_path)
    braking = [(0, 12, 1), (2, 8, -3), (4, 0, 0), (2000, 0, 0)]
    append(spark, base, "vehicle_positions", positions(spark, [dict(seq=n, t=t, speed=v, acc=a) for n, (t, v, a) in enumerate(braking)]), None)
    append(spark, base, "stop_arrivals", arrivals(spark, [dict(seq=1, t=1, scheduled=at(0))]), None)
    append(spark, base, "trip_stops", [], TRIP_STOPS)
    first = dict(map(tuple, jobs.analytics_entry_point(spark, base).collect()))
    assert first["emergency-stop-table"] == first["emergency-stop-streaming"] == 1
    assert first["vehicle-distribution"] == jobs.vehicle_distribution_job(spark, base).count() > 0

    append(spark, base, "vehicle_positions", positions(spark, [dict(seq=9, t=100)]), None)
    assert dict(map(tuple, jobs.analytics_entry_point(spark, base).collect())) == first
    staged = glob.glob(os.path.join(job_folder(spark, "analytics/*", base), "staged"))
    holding_positions = [folder for folder in staged if "speed" in spark.read.parquet(folder).columns]
    assert len(holding_positions) == 1
    assert spark.read.parquet(holding_positions[0]).agg(F.count("seq")).first()[0] == len(braking) + 1
