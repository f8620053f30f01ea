"""Stream jobs: exact lateness rule, and a stop and restart gives the same final rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from fleetgrid.sources.tables import SCHEMAS, read_table
from fleetgrid.streaming import jobs, replay


def _split_table(spark, source_dir, name, target_dir, parts):
    """Copy a table into `parts` Parquet files in seq order; returns the file folder."""
    df = read_table(spark, source_dir, name).orderBy("seq").toPandas()
    folder = os.path.join(target_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = (len(df) + parts - 1) // parts
    chunks = [df.iloc[i * size:(i + 1) * size] for i in range(parts)]
    return folder, chunks


def _write_chunk(spark, folder, name, chunk, n):
    spark.createDataFrame(chunk, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"part{n}"))
    # move the single data file up so the stream sees one file per part
    sub = os.path.join(folder, f"part{n}")
    for f in os.listdir(sub):
        if f.endswith(".parquet"):
            os.replace(os.path.join(sub, f), os.path.join(folder, f"{n:04d}.parquet"))


@pytest.fixture(scope="module")
def split_positions(spark, data_root):
    work = tempfile.mkdtemp(prefix="fleetgrid-stream-test-")
    base = os.path.join(work, "tables")
    folder, chunks = _split_table(spark, os.path.join(data_root, "sf0.01"), "vehicle_positions", base, 3)
    return base, folder, chunks


def _positions_frame(spark, base):
    return read_table(spark, base, "vehicle_positions").select(
        "seq", F.unix_millis("event_time").alias("ms"), F.col("vehicle.operator").alias("operator"),
        F.col("vehicle.number").alias("number"), "speed", "acceleration", "latitude", "longitude").toPandas()


def test_feed_archive_holds_each_message_once(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    first = jobs.feed_archive_job(spark, base).count()
    again = jobs.feed_archive_job(spark, base)
    assert again.count() == first == again.select("seq").distinct().count()
    assert first == read_table(spark, base, "feed_messages").count()


def test_replay_is_in_receipt_order(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = replay.feed_replay_job(spark, base).orderBy("replay_index").collect()
    keys = [(r.received_at, r.seq) for r in rows]
    assert keys == sorted(keys)
    assert [r.replay_index for r in rows] == list(range(1, len(rows) + 1))


def _split_and_run(spark, data_root, name, job):
    work = tempfile.mkdtemp(prefix="fleetgrid-stream-test-")
    base = os.path.join(work, "tables")
    folder, chunks = _split_table(spark, os.path.join(data_root, "sf0.01"), name, base, 3)
    _write_chunk(spark, folder, name, chunks[0], 0)
    job(spark, base).count()
    for n in (1, 2):
        _write_chunk(spark, folder, name, chunks[n], n)
    return base, job(spark, base)


def test_event_count_job_after_restart_equals_one_run(spark, data_root):
    base, result = _split_and_run(spark, data_root, "feed_messages", jobs.event_count_job)
    once = tempfile.mkdtemp(prefix="fleetgrid-stream-once-")
    import shutil
    shutil.copytree(os.path.join(base, "feed_messages.parquet"), os.path.join(once, "feed_messages.parquet"))
    single = jobs.event_count_job(spark, once)
    key = ["size_s", "window_start", "event_type", "mode", "message_count"]
    assert result.count() > 0
    assert sorted(map(tuple, result.select(*key).collect())) == sorted(map(tuple, single.select(*key).collect()))


def test_live_analytics_start_and_stop(spark, data_root):
    import time
    work = tempfile.mkdtemp(prefix="fleetgrid-live-")
    base = os.path.join(work, "tables")
    folder, chunks = _split_table(spark, os.path.join(data_root, "sf0.001"), "vehicle_positions", base, 2)
    _write_chunk(spark, folder, "vehicle_positions", chunks[0], 0)
    for name in ("stop_arrivals", "trip_stops"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    queries = jobs.start_analytics(spark, base, every_s=1)
    try:
        deadline = time.time() + 120
        while time.time() < deadline and any(q.lastProgress is None for q in queries):
            time.sleep(1)
        assert all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()
    # the finished job sees what the live run staged and completes the rest
    assert jobs.vehicle_distribution_job(spark, base).count() > 0


def test_flow_direction_job_across_a_restart_equals_one_run(spark, data_root):
    import shutil
    base, result = _split_and_run(spark, data_root, "vehicle_positions", jobs.flow_direction_job)
    once = tempfile.mkdtemp(prefix="fleetgrid-stream-once-")
    shutil.copytree(os.path.join(base, "vehicle_positions.parquet"), os.path.join(once, "vehicle_positions.parquet"))
    single = jobs.flow_direction_job(spark, once)
    cols = ["window_end", "from_cell", "to_cell", "transition_count"]
    assert sorted(map(tuple, result.select(*cols).collect())) == sorted(map(tuple, single.select(*cols).collect()))
    assert result.count() > 0


def test_replay_in_many_batches_keeps_order_and_skips_a_prefix(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = replay.feed_replay_job(spark, base, skip=7, slice_rows=1000).orderBy("replay_index").collect()
    total = read_table(spark, base, "feed_messages").count()
    assert [r.replay_index for r in rows] == list(range(1, total - 7 + 1))
    keys = [(r.received_at, r.seq) for r in rows]
    assert keys == sorted(keys)


def test_late_split_job_across_a_restart_equals_batch_labels(spark, data_root):
    from fleetgrid.plans import telemetry
    base, result = _split_and_run(spark, data_root, "vehicle_positions", jobs.late_split_job)
    got = {(r.seq, r.too_late) for r in result.collect()}
    expected = {(r.seq, r.too_late) for r in telemetry.late_row_split(spark, base).collect()}
    assert got == expected and any(late for _, late in got)


def _write_lines(folder):
    def handler(rows):
        import uuid
        if rows:
            with open(os.path.join(folder, f"{uuid.uuid4().hex}.txt"), "w") as fh:
                fh.write("\n".join(r["description"] for r in rows))
    return handler


def test_event_count_job_sends_30_s_lines_to_the_callback(spark, data_root):
    import shutil
    out = tempfile.mkdtemp(prefix="fleetgrid-callback-")
    base = tempfile.mkdtemp(prefix="fleetgrid-counts-")
    shutil.copy(os.path.join(data_root, "sf0.001", "feed_messages.parquet"), os.path.join(base, "feed_messages.parquet"))
    shutil.copy(os.path.join(data_root, "sf0.001", "recordings.parquet"), os.path.join(base, "recordings.parquet"))
    result = jobs.event_count_job(spark, base, callback=_write_lines(out), console=True)
    sent = [line for f in os.listdir(out) for line in open(os.path.join(out, f)).read().splitlines()]
    expected = [r.description for r in result.filter("size_s = 30").collect()]
    assert sorted(sent) == sorted(expected) and sent


def test_ingestion_job_writes_typed_topics_and_rejects(spark, data_root):
    from fleetgrid.plans import recorded_feed
    from fleetgrid.sources.tables import STOP_EVENTS, VEHICLE_POSITIONS
    from fleetgrid.streaming.runner import job_folder
    base = os.path.join(data_root, "sf0.01")
    ingested = jobs.ingestion_job(spark, base)
    folder = job_folder(spark, "ingestion", os.path.abspath(base))
    topics = os.path.join(folder, "topics")
    positions = spark.read.parquet(os.path.join(topics, "input.vehicle-position")).drop("batch_id")
    arrivals = spark.read.parquet(os.path.join(topics, "input.arrival")).drop("batch_id")
    assert positions.schema.simpleString() == VEHICLE_POSITIONS.simpleString()
    assert arrivals.schema.simpleString() == STOP_EVENTS.simpleString()
    assert {r.seq for r in positions.collect()} == {r.seq for r in recorded_feed.parsed_positions(spark, base).collect()}
    rejects = spark.read.parquet(os.path.join(folder, "rejects")).drop("batch_id")
    assert {tuple(r) for r in rejects.collect()} == {tuple(r) for r in recorded_feed.feed_rejects(spark, base).collect()}
    assert ingested.count() == recorded_feed.ingest_recorded_feed(spark, base).count()
    again = jobs.feed_ingestion_rejects_job(spark, base)
    assert again.columns == ["seq", "reason"] and sorted(again.collect()) == sorted(rejects.collect())
