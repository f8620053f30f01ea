"""Recording files, metric CSVs and order messages."""

import base64
import bz2
import os
import tempfile

import pandas as pd

from fleetgrid.sources.metrics import read_metrics, write_metrics
from fleetgrid.sources.recordings import read_recording_headers, read_recording_messages
from fleetgrid.sources.topics import read_orders

# a made-up recording for the test; the last line has no newline
HEADER = "Broker: broker.example:8883\nTopics: /hfp/v2/journey/#\nStart time: 2020-06-02T10:31:46.250000+00:00\n\n"
PAYLOADS = ['{"VP": {"tst": "2020-06-02T10:31:45.900Z", "oper": 42, "veh": 6938, "lat": 60.17, "long": 24.94}}',
            '{"ARS": {"tst": "2020-06-02T10:33:42.000Z", "oper": 42, "veh": 6938, "stop": 1020101}}',
            '{"VP": {"tst": "2020-06-02T10:33:43.000Z", "oper": 42, "veh": 6938, "lat": 60.18, "long": 24.95}}']


def _body():
    lines = [f'{0.125 + n} "/hfp/v2/journey/ongoing/vp/bus/0042/06938" {n % 2} {n == 1} '
             + base64.b64encode(p.encode()).decode() for n, p in enumerate(PAYLOADS)]
    return HEADER + "\n".join(lines)


def test_plain_and_bz2_recordings_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="fleetgrid-rec-")
    with open(os.path.join(folder, "a.rec"), "w") as fh:
        fh.write(_body())
    with open(os.path.join(folder, "b.rec.bz2"), "wb") as fh:
        fh.write(bz2.compress(_body().encode()))
    msgs = read_recording_messages(spark, folder).orderBy("recording_id", "seq").collect()
    assert len(msgs) == 6
    assert [m.payload for m in msgs[:3]] == PAYLOADS
    assert [m.retain for m in msgs[:3]] == [0, 1, 0] and [m.qos for m in msgs[:3]] == [0, 1, 0]
    assert sorted(m.seq for m in msgs) == list(range(1, 7))
    heads = {os.path.basename(r.recording_id): r for r in read_recording_headers(spark, folder).collect()}
    assert heads["a.rec"].broker == "broker.example:8883"
    assert heads["b.rec.bz2"].start_time == "2020-06-02T10:31:46.250000+00:00"


def test_metrics_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="fleetgrid-metrics-")
    df = spark.createDataFrame([("vehicle-distribution", 1, 2, 3, 4)],
                               "job string, ingress_ingestion_timestamp long, ingress_consumption_timestamp long, "
                               "egress_ingestion_timestamp long, egress_consumption_timestamp long")
    write_metrics(df, os.path.join(folder, "latency"), "latency")
    assert read_metrics(spark, os.path.join(folder, "latency"), "latency").collect() == df.collect()


def test_orders_from_json_messages(spark):
    # made-up order messages for the test
    msgs = spark.createDataFrame(pd.DataFrame({
        "topic": ["orders"] * 2,
        "value": ['{"id": "u1", "name": "Äino", "destination": "Kamppi"}', '{"id": "u2", "name": null}'],
        "timestamp": pd.to_datetime(["2026-10-24 20:00:00", "2026-10-24 20:00:01"])}))
    rows = read_orders(msgs).orderBy("event_time").collect()
    assert [(r.id, r.name, r.destination) for r in rows] == [("u1", "Äino", "Kamppi"), ("u2", None, None)]
    assert rows[0].event_time is not None
