"""Trips are looked up once, however often they are used. All trips here are made up for the tests."""

import builders as B

from fleetgrid.operators import trips
from fleetgrid.sources.tables import VEHICLE_POSITIONS, read_table
from fleetgrid.streaming.trip_refresh import run_trip_refresh, trip_refresh_job


def test_only_unseen_keys_are_asked_again(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def lookup(route_id, direction, operating_day, departure_seconds):
        calls.add(1)
        if route_id == "slow":
            raise TimeoutError
        return None if route_id == "gone" else (60.5, 25.5)

    source, folder = str(tmp_path / "positions"), str(tmp_path / "job")
    resolver = trips.service_resolver(lookup, connections=2)

    def run(rows):
        B.positions(spark, rows).coalesce(1).write.mode("append").parquet(source)
        before = calls.value
        states = run_trip_refresh(spark, spark.readStream.schema(VEHICLE_POSITIONS).parquet(source), folder, resolver)
        last = states.filter(states.batch_id == states.agg({"batch_id": "max"}).first()[0]).collect()
        return calls.value - before, {r.route_id: (r.found, r.final_lat, r.uses, r.looked_up) for r in last}

    first = [dict(seq=1, t=0, route="a"), dict(seq=2, t=5, route="a"), dict(seq=2, t=5, route="a"),
             dict(seq=3, t=6, route="gone"), dict(seq=4, t=7, route="slow"), dict(seq=5, t=7, route=None)]
    assert run(first) == (3, {"a": (True, 60.5, 2, True), "gone": (False, None, 1, True), "slow": (None, None, 1, True)})
    # the missing trip is remembered, the one without an answer is asked again
    second = [dict(seq=11, t=600, route="gone"), dict(seq=12, t=601, route="slow"), dict(seq=13, t=602, route="b")]
    assert run(second) == (2, {"a": (True, 60.5, 0, False), "gone": (False, None, 1, False), "slow": (None, None, 1, True),
                               "b": (True, 60.5, 1, True)})
    # "a" was last used more than 20 minutes before, "gone" less
    assert run([dict(seq=21, t=1500, route="gone"), dict(seq=22, t=1501, route="a")]) == (
        1, {"gone": (False, None, 1, False), "b": (True, 60.5, 0, False), "a": (True, 60.5, 1, True)})


def test_refreshed_trips_equal_the_join_with_the_trip_table(spark, small):
    got = trip_refresh_job(spark, small)
    positions, table = read_table(spark, small, "vehicle_positions"), read_table(spark, small, "trip_stops")
    expected = trips.positions_with_final_stop(positions, table).groupBy(*trips.TRIP_KEY, "final_lat", "final_lon").count()
    key = [*trips.TRIP_KEY, "final_lat", "final_lon"]
    assert {tuple(r) for r in got.filter("found").select(*key, "uses").collect()} == {tuple(r) for r in expected.select(*key, "count").collect()}
    assert got.filter("not looked_up").count() == 0
