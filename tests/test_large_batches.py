"""Rows of large tables are dealt to more tasks, with the same results. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from builders import arrivals, at, positions
from fleetgrid.operators import ordering
from fleetgrid.operators.trips import cache_lookups
from fleetgrid.plans import telemetry
from fleetgrid.sources.tables import FEED_MESSAGES, RECORDINGS, TRIP_STOPS, read_table
from fleetgrid.streaming import jobs, keyed, stops
from fleetgrid.streaming.keyed import state_partitions
from fleetgrid.streaming.runner import job_folder
from test_many_batches import HEADER, append, message

VEHICLES, BRAKING = 40, [(0, 12, 1), (1, 8, -3), (2, 4, -2), (3, 0, 0)]


@pytest.fixture
def many(spark, tmp_path, monkeypatch):
    """A table of 40 vehicles that brake to a stop, each row twice, far too large for one task."""
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 20)
    rows = [dict(seq=t * VEHICLES + n, t=t, number=n, speed=speed, acc=acc) for t, speed, acc in BRAKING for n in range(VEHICLES)]
    table = positions(spark, rows)
    table.union(table).coalesce(1).write.parquet(str(tmp_path / "vehicle_positions.parquet"))
    return str(tmp_path)


def tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_rows_for_one_task_stay_and_more_are_dealt(spark):
    rows = spark.range(0, 1000, 1, 1)
    assert ordering.dealt(rows, 1000, "id") is rows
    assert tasks(ordering.dealt(rows, 1000, "id", per_task=50)) == 20


def test_rows_that_a_task_sorts_are_fewer(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 300)
    rows = spark.range(0, 1000, 1, 1).withColumn("value", F.col("id") % 7)
    seen = ordering.with_running_max_before(rows, "id", "value", "seen", F.floor(F.col("id") / 10), 1000)
    sizes = [r["count"] for r in seen.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 200


def test_vehicles_are_counted_from_narrow_rows_whatever_is_null(spark, many):
    unknown = positions(spark, [dict(seq=1000 + n, t=3, number=None, operator=None) for n in range(3)])
    unknown.write.mode("append").parquet(f"{many}/vehicle_positions.parquet")
    counts = jobs.vehicle_distribution_job(spark, many).groupBy("window_end").agg(F.sum("vehicle_count").alias("n")).collect()
    assert {r.n for r in counts} == {VEHICLES + 1}  # vehicles without a number are one
    staged = spark.read.parquet(os.path.join(job_folder(spark, "vehicle_distribution", many), "staged"))
    assert set(staged.columns) == {"seq", "event_time", "vehicle", "latitude", "longitude", "_seen", "batch_id"}


@pytest.mark.parametrize("job, folder", [(jobs.emergency_stop_job, "emergency_stop"), (jobs.emergency_stop_sql_job, "emergency_stop_sql")])
def test_every_vehicle_of_a_large_batch_is_staged_whole_in_one_of_many_files(spark, many, job, folder):
    assert sorted(r.number for r in job(spark, many).collect()) == list(range(VEHICLES))
    staged = spark.read.parquet(os.path.join(job_folder(spark, folder, many), "staged")).select("vehicle.number", F.input_file_name().alias("file"))
    files = staged.distinct().groupBy("number").count().collect()
    assert {r["count"] for r in files} == {1} and staged.select("file").distinct().count() > 8


def test_rows_wait_for_the_state_without_what_it_does_not_need(spark, tmp_path, monkeypatch):
    waiting = []
    monkeypatch.setattr(stops, "packed", lambda rows, keys: waiting.append((rows.columns, keys)) or keyed.packed(rows, keys))
    braking = [dict(seq=10 * t + number, t=t, number=number, type=kind, speed=speed, acc=acc)
               for number, kind in ((1, "BUS"), (2, None)) for t, speed, acc in BRAKING]
    late = [dict(seq=90, t=-60, number=1), dict(seq=91, t=-60, number=3)]
    positions(spark, braking + late).write.parquet(str(tmp_path / "vehicle_positions.parquet"))
    found = jobs.emergency_stop_job(spark, str(tmp_path)).collect()
    assert {(r.number, r.vehicle_type) for r in found} == {(1, "BUS"), (2, None)} and len(found) == 2
    assert waiting == [(["operator", "number", "ms", "seq", "speed", "acceleration", "latitude", "longitude", "vehicle_type"],
                        ["operator", "number", "vehicle_type"])]


def test_arrivals_are_dealt_by_the_windows_they_are_copied_to(spark, tmp_path, monkeypatch):
    dealt = []
    monkeypatch.setattr(jobs, "dealt", lambda df, rows, *keys: dealt.append(ordering.dealt(df, rows, *keys)) or dealt[-1])
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 100)
    rows = [dict(seq=n, t=n, lat=60.1 + n % 20 / 100, scheduled=at(0) if n else None) for n in range(41)]
    arrivals(spark, rows + rows[:5]).coalesce(1).write.parquet(str(tmp_path / "stop_arrivals.parquet"))
    found = jobs.delay_distribution_job(spark, str(tmp_path))
    assert dealt[0].rdd.getNumPartitions() == 28  # 46 arrivals in 60 windows each
    assert found.groupBy("window_end").count().count() == 68 and found.filter("p50 is null").isEmpty()


def test_state_has_more_partitions_when_many_rows_wait(spark):
    assert state_partitions(spark, 0) == 4
    assert state_partitions(spark, 200_000_000) == 100


def test_a_large_batch_is_split_by_lateness_row_by_row(spark, many):
    got = jobs.late_split_job(spark, many)
    assert got.count() == VEHICLES * len(BRAKING) and got.filter("too_late").isEmpty()


def test_large_tables_are_packed_and_looked_up_whole(spark, many):
    read_table(spark, many, "vehicle_positions").limit(0).select(
        "seq", "event_time", "ingestion_time", "vehicle", "latitude", "longitude", F.lit(1).alias("stop"),
        F.col("event_time").alias("scheduled_arrival"), F.col("event_time").alias("scheduled_departure")).write.parquet(f"{many}/stop_arrivals.parquet")
    packed = telemetry.envelope_round_trip(spark, many)
    assert packed.count() == VEHICLES * len(BRAKING) and tasks(packed) > 8
    found = cache_lookups(read_table(spark, many, "vehicle_positions"), spark.createDataFrame([], TRIP_STOPS)).first()
    assert found.uses == VEHICLES * len(BRAKING) and not found.resolved


def test_messages_are_ingested_in_small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MESSAGES_PER_TASK", 5)
    append(spark, tmp_path, "recordings", [HEADER], RECORDINGS)
    append(spark, tmp_path, "feed_messages", [message(i, i, "ars") for i in range(60)], FEED_MESSAGES)  # without a stop: all are rejected
    rejected = jobs.feed_ingestion_rejects_job(spark, str(tmp_path))
    assert rejected.count() == 60 and rejected.select(F.input_file_name()).distinct().count() > 4
