"""Trips run, punctuality and dwell times on hand-made rows with written-out results."""

import datetime as dt

from builders import arrivals, at, positions, trips
from fleetgrid.operators import service


def test_dwell_is_from_arrival_to_first_departure_before_the_next_arrival(spark):
    came = arrivals(spark, [{"seq": 1, "t": 0, "stop": 7}, {"seq": 1, "t": 0, "stop": 7}, {"seq": 2, "t": 90, "stop": 8},
                            {"seq": 3, "t": 4000, "stop": 7}, {"seq": 4, "t": 0, "stop": 7, "operator": 42000}])
    left = arrivals(spark, [{"seq": 1, "t": 20, "stop": 7}, {"seq": 2, "t": 25, "stop": 7}, {"seq": 3, "t": 95, "stop": 7},
                            {"seq": 4, "t": 9000, "stop": 7}])
    rows = {tuple(r) for r in service.stop_dwell_times(came, left).collect()}
    assert rows == {(7, 2, 2, 20_000, 5_000_000, 5_000_000), (8, 1, 0, None, None, None)}


def test_arrival_takes_the_route_its_vehicle_last_reported(spark):
    seen = positions(spark, [{"seq": 1, "t": 0, "route": "A"}, {"seq": 2, "t": 7200, "route": "B", "direction": True},
                             {"seq": 3, "t": 7200, "route": None}, {"seq": 4, "t": 0, "route": "C", "number": 2}])
    came = arrivals(spark, [{"seq": 10 + n, "t": 3600 + 60 * n, "scheduled": at(3600)} for n in range(1, 11)]
                    + [{"seq": 30, "t": 7200, "scheduled": at(7260)}, {"seq": 31, "t": 7300},
                       {"seq": 32, "t": 5, "number": 3, "scheduled": at(0)}])
    rows = {tuple(r) for r in service.route_punctuality(came, seen).collect()}
    assert rows == {("A", 0, "2026-10-24", 10, 5, 9, 10), ("B", 1, "2026-10-24", 1, -1, -1, -1)}


def test_trips_nobody_ran_are_kept(spark):
    day = dt.date(2026, 10, 24)
    table = trips(spark, [("1001", 0, day, 79_200, []), ("1001", 1, day, 79_200, None)])
    seen = positions(spark, [{"seq": 1, "t": 0}, {"seq": 1, "t": 0}, {"seq": 2, "t": 60, "number": 2},
                             {"seq": 3, "t": 90, "operator": 42000}])
    rows = {tuple(r) for r in service.operated_trips(seen, table).collect()}
    assert rows == {("1001", 0, day, 79_200, 2, at(0), at(60)), ("1001", 1, day, 79_200, 0, None, None)}


def test_empty_tables_give_no_rows(spark):
    none = arrivals(spark, [])
    assert service.stop_dwell_times(none, none).count() == 0
    assert service.route_punctuality(none, positions(spark, [])).count() == 0
