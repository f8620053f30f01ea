"""Small typed test inputs built in code. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fleetgrid.sources.tables import RIDE_ORDERS, STOP_EVENTS, TRIP_STOPS, VEHICLE_POSITIONS

EPOCH = dt.datetime(2026, 10, 24, 20, 0, 0)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def positions(spark, rows):
    """rows: dicts with seq, t (seconds after EPOCH) and optional fields."""
    out = []
    for r in rows:
        out.append((r["seq"], r.get("time") or at(r["t"]), r.get("time") or at(r["t"]),
                    (r.get("type", "BUS"), r.get("operator", 12), r.get("number", 1)),
                    (r.get("route", "1001"), r.get("direction", False), r.get("oday", "2026-10-24"), r.get("start", "22:00")),
                    float(r.get("lat", 60.17)), float(r.get("lon", 24.94)), r.get("heading", 0),
                    float(r.get("speed", 0.0)), float(r.get("acc", 0.0))))
    return spark.createDataFrame(out, VEHICLE_POSITIONS)


def arrivals(spark, rows):
    out = []
    for r in rows:
        out.append((r["seq"], r.get("time") or at(r["t"]), r.get("time") or at(r["t"]),
                    ("BUS", r.get("operator", 12), r.get("number", 1)),
                    float(r.get("lat", 60.17)), float(r.get("lon", 24.94)), r.get("stop", 1),
                    r.get("scheduled"), r.get("scheduled")))
    return spark.createDataFrame(out, STOP_EVENTS)


def trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_STOPS)


def orders(spark, rows):
    return spark.createDataFrame([(r["seq"], at(r["t"]), r["id"], r.get("name"), r.get("destination"))
                                  for r in rows], RIDE_ORDERS)
