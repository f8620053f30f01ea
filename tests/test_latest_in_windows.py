"""The latest row of a key in each window, without a copy of the row for every window. All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from builders import positions
from fleetgrid.operators import ordering
from fleetgrid.streaming.runner import gated_windows, label_rows, latest_in_gated_windows

SIZE_S, SLIDE_S = 300, 5


def labelled(spark, rows):
    return label_rows(positions(spark, rows), None).select("seq", "event_time", "_seen", F.col("vehicle.number").alias("number"))


def test_late_rows_and_gaps_give_the_same_latest_rows_as_copies_in_every_window(spark):
    draw = random.Random(5)
    clock, rows = 3000.0, []
    for seq in range(600):  # passes a full hour; one row in five is late, by up to six minutes
        clock += draw.choice([0.5, 1, 4, 40])
        rows.append(dict(seq=seq, t=clock - (draw.uniform(0, 360) if draw.random() < 0.2 else 0), number=draw.randrange(3)))
    rows = labelled(spark, rows + rows[100:110]).persist()
    for lateness_s in (0, 5):
        copies = gated_windows(rows, SIZE_S, SLIDE_S, lateness_s).groupBy("window_end", "number").agg(F.max_by("seq", F.struct("event_time", "seq")))
        found = latest_in_gated_windows(rows, ["number"], F.col("seq"), SIZE_S, SLIDE_S, lateness_s)
        seconds = F.sequence("first_end_s", "last_end_s", F.lit(SLIDE_S).cast("long"))
        got = found.select(F.explode(F.transform(seconds, F.timestamp_seconds)), "number", "value").collect()
        assert sorted(got) == sorted(copies.collect()) and len(got) > 1000


def test_a_vehicle_that_reports_every_second_is_kept_once_in_each_slide(spark):
    rows = labelled(spark, [dict(seq=t, t=t) for t in range(600)])
    assert latest_in_gated_windows(rows, ["number"], F.col("seq"), SIZE_S, SLIDE_S, 0).count() == 600 / SLIDE_S


def test_large_tables_are_dealt_once(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 300)
    times = [(n, n % 3 or None, 3300 + n) for n in range(600)]  # over the turn of an hour; one vehicle has no number
    rows = label_rows(spark.createDataFrame(times, "seq long, number int, s long").select("seq", "number", F.timestamp_seconds("s").alias("event_time")), None)
    few, many = (latest_in_gated_windows(rows, ["number"], F.col("seq"), SIZE_S, SLIDE_S, 0, count=count) for count in (0, 600))
    assert many._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(number") == 1
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))
