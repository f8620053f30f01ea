"""Emergency stops while positions come in: a cruising vehicle that brakes to a stop."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetgrid.streaming.keyed import Chain, Gate, added_up, all_changes, packed, run_keyed, unpacked, vehicle_keys

STOP = ("stop_seq long, operator int, number int, vehicle_type string, event_time timestamp, latitude float, longitude float, "
        "speed_diff float, max_deceleration float")


class EmergencyStopMatcher(StatefulProcessor):
    """Finds emergency stops of a vehicle. Its state holds the rows that a coming row can still affect: some seconds."""

    FIELDS = ["ms", "seq", "speed", "acceleration", "latitude", "longitude", "vehicle_type"]

    def __init__(self, strict: bool, cruise: float = 10.0, stop: float = 1.0, within_ms: int = 10_000, delay_ms: int = 1000):
        self.strict, self.cruise, self.stop, self.within_ms, self.delay_ms = strict, cruise, stop, within_ms, delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        row = "array<struct<ms:long,seq:long,speed:float,acceleration:float,latitude:float,longitude:float,vehicle_type:string>>"
        match = "array<struct<stop_seq:long,vehicle_type:string,ms:long,latitude:float,longitude:float,speed_diff:float,max_deceleration:float>>"
        self.state = handle.getValueState("open", f"settled long, rows {row}, reported {match}")

    def end_of(self, rows: list[tuple], i: int) -> int | None:
        """The row at which a match that starts at row i ends."""
        if rows[i][2] < self.cruise or i + 1 == len(rows) or rows[i + 1][3] >= 0:
            return None
        for j in range(i + 2, len(rows)):
            if rows[j][0] - rows[i][0] >= self.within_ms:
                return None
            stopped = rows[j][2] < self.stop
            if self.strict and rows[j][3] >= 0:
                return j if stopped else None
            if not self.strict and stopped and rows[j - 1][3] < 0:
                return j
        return None

    def matches(self, rows: list[tuple], settled: int) -> tuple[list[tuple], list[tuple], int]:
        """Final matches, those that a coming row may change, and the first row that must be kept.

        Coming rows are not older than `settled`, so what lies before it is decided.
        """
        final, open_, keep, i = [], [], None, 0
        decided = bisect_left(rows, settled - self.within_ms, key=itemgetter(0))  # up to here only matches count
        speed, acceleration = (np.array([row[field] for row in rows]) for field in (2, 3))
        starts = np.flatnonzero(~(speed[:-1] < self.cruise) & ~(acceleration[1:] >= 0)).tolist()
        while i < len(rows):
            if i < decided:
                start = bisect_left(starts, i)
                i = min(starts[start], decided) if start < len(starts) else decided
                if i == len(rows):
                    break
            j = self.end_of(rows, i)
            last = rows[i][0] if rows[i][2] < self.cruise else rows[i][0] + self.within_ms - 1 if j is None else rows[j][0]
            if keep is None and last >= settled:
                keep = i
            if j is not None:
                found = (rows[j][1], rows[j][6], rows[j][0], rows[j][4], rows[j][5],
                         float(np.float32(rows[i][2]) - np.float32(rows[j][2])), min(row[3] for row in rows[i + 1:j]))
                (final if keep is None else open_).append(found)
            i = i + 1 if j is None else j + 1
        return final, open_, len(rows) if keep is None else keep

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        settled, waiting, reported = self.state.get() if self.state.exists() else (-(1 << 62), [], [])
        known = {row[1]: tuple(row) for row in waiting}
        frames = list(rows)
        values = unpacked(frames, self.FIELDS[:-1])
        kinds = [None if pd.isna(kind) else kind for frame in frames for kind, times in zip(frame["vehicle_type"], frame["ms"]) for _ in times]
        settled = max(settled, int(values[0].max()) - self.delay_ms)
        for row in zip(*(value.tolist() for value in values), kinds):
            known.setdefault(row[1], row)
        ordered = sorted(known.values(), key=itemgetter(0, 1))
        final, open_, keep = self.matches(ordered, settled)
        before, now = set(map(tuple, reported)), set(final + open_)
        self.state.update((settled, ordered[keep:], open_))
        changes = [(*match, 1) for match in now - before] + [(*match, -1) for match in before - now]
        out = pd.DataFrame(changes, columns=["stop_seq", "vehicle_type", "ms", "latitude", "longitude", "speed_diff", "max_deceleration", "change"])
        yield out.assign(operator=key[0], number=key[1])[
            ["stop_seq", "operator", "number", "vehicle_type", "ms", "latitude", "longitude", "speed_diff", "max_deceleration", "change"]]

    def close(self) -> None:
        pass


def start_emergency_stops(spark: SparkSession, stream: DataFrame | Gate, folder: str, strict: bool = False, every_s: int | None = None,
                          publish: Callable[[int, DataFrame], None] | None = None) -> Chain:
    """Start the job that finds emergency stops; `publish` gets those that are new in a batch."""
    matcher = EmergencyStopMatcher(strict)

    def narrow(rows: DataFrame) -> DataFrame:
        # all rows that wait for a part of the state are sorted in one task: late ones stay out, and a vehicle's type is not repeated for each
        in_time = F.col("_seen").isNull() | (F.unix_millis("event_time") >= F.unix_millis("_seen") - matcher.delay_ms)
        return packed(rows.filter(F.col("event_time").isNotNull() & in_time).select(
            *[key.alias(name) for name, key in vehicle_keys().items()], F.unix_millis("event_time").alias("ms"),
            "seq", "speed", "acceleration", "latitude", "longitude", F.col("vehicle.type").alias("vehicle_type")), [*vehicle_keys(), "vehicle_type"])

    def timed(changes: DataFrame) -> DataFrame:
        return changes.select(
            "stop_seq", "operator", "number", "vehicle_type", F.timestamp_millis("ms").alias("event_time"), "latitude", "longitude",
            "speed_diff", "max_deceleration", "change")

    def new_stops(batch_id: int, changes: DataFrame) -> None:
        publish(batch_id, changes.filter("change > 0").drop("change"))

    return run_keyed(spark, stream, folder, vehicle_keys(), narrow, matcher, STOP.replace("event_time timestamp", "ms long") + ", change int",
                     timed, every_s, publish and new_stops)


def emergency_stop_results(spark: SparkSession, folder: str) -> DataFrame:
    return added_up(all_changes(spark, folder, STOP + ", change int")).drop("change")
