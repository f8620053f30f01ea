"""The map's feed: edge ids, messages per topic, and the same rows after a stop. Positions and arrivals are made up for the tests."""

import glob
import json
import os

import numpy as np

from builders import EPOCH, arrivals, at, positions
from fleetgrid.streaming import jobs, map_feed


def test_map_feed_writes_messages_and_resumes(spark, tmp_path):
    base = str(tmp_path)

    def table(name):
        return os.path.join(base, f"{name}.parquet")

    drive = [dict(seq=i, t=i, lat=60.17 + i * 0.0004, speed=12.0, acc=0.0) for i in range(1, 60)]
    stop = [dict(seq=60, t=60, lat=60.2, speed=12.0, acc=1.0), dict(seq=61, t=61, lat=60.2, speed=8.0, acc=-3.0), dict(seq=62, t=62, lat=60.2)]
    late = [dict(seq=i, t=i, lat=60.2) for i in range(63, 70)]
    due = at(0)
    spark.createDataFrame([("1001", 0, EPOCH.date(), 79200, [(60.3, 24.9)])],
                          "route_id string, direction int, operating_day date, departure_seconds int, stops array<struct<lat:double,lon:double>>"
                          ).write.parquet(table("trip_stops"))
    for rows in (drive + stop, late):
        positions(spark, rows).coalesce(1).write.mode("append").parquet(table("vehicle_positions"))
        arrivals(spark, [dict(seq=rows[0]["seq"], t=rows[0]["t"] + 100, scheduled=due)]).coalesce(1).write.mode("append").parquet(table("stop_arrivals"))
        result = map_feed.map_feed_job(spark, base)
    got = result.collect()

    one_by_one = {
        "analytics.vehicle-distribution": jobs.vehicle_distribution_job, "analytics.delay-distribution": jobs.delay_distribution_job,
        "analytics.flow-direction": jobs.flow_direction_job, "analytics.final-stop-distribution": jobs.final_stop_distribution_job,
        "analytics.emergency-stop-detection-streaming": jobs.emergency_stop_job}
    for topic, job in one_by_one.items():
        assert 0 < job(spark, base).count() == sum(r.topic == topic for r in got)
    stops = [r for r in got if r.lat is not None]
    assert [(r.place, r.veh_type, r.max_dec, r.speed_diff, r["count"]) for r in stops] == [("62", "bus", -3.0, 12.0, None)]

    files = glob.glob(os.path.join(map_feed.message_folder(spark, base), "topic=*", "batch_id=*", "*.txt"))
    sent = {}
    for file in files:
        topic = next(part for part in file.split(os.sep) if part.startswith("topic=")).removeprefix("topic=")
        sent.setdefault(topic, []).extend(json.loads(line) for line in open(file).read().splitlines())
    assert set(sent) == set(one_by_one)
    assert [m["data"].keys() for m in sent["analytics.emergency-stop-detection-streaming"]] == [{"veh_type", "lat", "lon", "max_dec", "speed_diff"}]
    for topic, fields in [("analytics.vehicle-distribution", {"geocell", "count"}), ("analytics.flow-direction", {"edge", "count"}),
                          ("analytics.delay-distribution", {"geocell", "p50", "p90", "p99"})]:
        name = "edge" if "edge" in fields else "geocell"
        latest = {(m["timestamp"], m["data"][name]) for m in sent[topic] if m["data"].keys() == fields}
        assert latest >= {(r.timestamp, r.place) for r in got if r.topic == topic}
