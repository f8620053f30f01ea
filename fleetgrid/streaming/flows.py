"""Moves between neighbouring cells while positions come in, and the way most of them go."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetgrid.functions.geocell import cell_distance, geocell
from fleetgrid.operators.windows import pane_start
from fleetgrid.streaming.keyed import Chain, Gate, added_up, all_changes, packed, run_keyed, unpacked, vehicle_keys
from fleetgrid.streaming.runner import first_open_end

MOVE = "ms long, from_cell long, to_cell long, seen_ms long, change long"
EDGES = "window_end timestamp, from_cell long, to_cell long, change long"
NOT_SEEN = -(1 << 62)


class CellTracker(StatefulProcessor):
    """Gives a vehicle's changes of cell, in the order of its times.

    Rows are kept by ten minutes, named by the first. A batch reads those that it has rows for and those
    beside them, so a late row finds its neighbours and corrects the moves around it. What is more than
    `keep_ms` older than the newest is forgotten.
    """

    MINUTE = 60_000
    TOGETHER = 10  # each value of the state costs a call to the store, which takes longer than its rows

    def __init__(self, keep_ms: int = 7 * 24 * 3_600_000):
        self.keep = keep_ms // self.MINUTE

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.minutes = handle.getValueState("minutes", "minutes binary")
        self.rows = handle.getMapState("rows", "minute long", "rows binary")

    @staticmethod
    def moves(rows: np.ndarray) -> set[tuple]:
        """(seq, time, from, to, seen) wherever the cell of rows (time, seq, cell, seen) differs from the one before."""
        at = np.flatnonzero(rows[1:, 2] != rows[:-1, 2]) + 1
        return set(zip(*(column.tolist() for column in (rows[at, 1], rows[at, 0], rows[at - 1, 2], rows[at, 2], rows[at, 3]))))

    def minute(self, minute: int) -> np.ndarray:
        return np.frombuffer(self.rows.getValue((minute,))[0], np.int64).reshape(-1, 4)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = np.frombuffer(self.minutes.get()[0], np.int64) if self.minutes.exists() else np.zeros(0, np.int64)
        new = np.column_stack(unpacked(rows, ["ms", "seq", "cell", "seen_ms"])).astype(np.int64)
        of_row = new[:, 0] // self.MINUTE // self.TOGETHER * self.TOGETHER
        touched = np.unique(of_row)
        minutes = np.union1d(known, touched)
        at = np.searchsorted(minutes, touched)
        read = minutes[np.unique(np.clip(np.concatenate([at - 1, at, at + 1]), 0, len(minutes) - 1))]
        before, after = [np.zeros((0, 4), np.int64)], []
        had = set(known.tolist())
        for minute in read.tolist():
            old = self.minute(minute) if minute in had else before[0]
            before.append(old)
            added = new[of_row == minute]
            if len(added):
                together = np.concatenate([old, added])
                together = together[np.unique(together[:, 1], return_index=True)[1]]  # a repeated row counts once
                old = together[np.lexsort((together[:, 1], together[:, 0]))]
                self.rows.updateValue((minute,), (old.tobytes(),))
            after.append(old)
        stale = minutes < minutes[-1] - self.keep
        for minute in minutes[stale].tolist():
            self.rows.removeKey((minute,))
        self.minutes.update((minutes[~stale].tobytes(),))
        earlier, now = self.moves(np.concatenate(before)), self.moves(np.concatenate(after))
        changes = [(*move[1:], 1) for move in now - earlier] + [(*move[1:], -1) for move in earlier - now]
        yield pd.DataFrame(changes, columns=["ms", "from_cell", "to_cell", "seen_ms", "change"], dtype="int64")

    def close(self) -> None:
        pass


def busiest_ways(edges: DataFrame) -> DataFrame:
    """The edge most taken from each cell in each window, ties to the smallest cell reached."""
    best = edges.groupBy("window_end", "from_cell").agg(
        F.max_by(F.struct("to_cell", "change"), F.struct(F.col("change"), -F.col("to_cell"))).alias("b"))
    return best.select("window_end", "from_cell", F.col("b.to_cell").alias("to_cell"), F.col("b.change").alias("transition_count"))


def start_flow_direction(spark: SparkSession, stream: DataFrame | Gate, folder: str, size_s: int = 300, slide_s: int = 5, lateness_s: int = 5,
                         every_s: int | None = None, publish: Callable[[int, DataFrame], None] | None = None) -> Chain:
    """Start the job that counts moves per edge and window; `publish` gets the results of the windows and cells a batch changed."""
    def narrow(rows: DataFrame) -> DataFrame:
        values = {"ms": F.unix_millis("event_time"), "seq": F.col("seq"), "cell": geocell("latitude", "longitude"), "seen_ms": F.unix_millis("_seen")}
        return packed(rows.select(
            *[key.alias(name) for name, key in vehicle_keys().items()],
            *[F.coalesce(value, F.lit(NOT_SEEN)).alias(name) for name, value in values.items()]), list(vehicle_keys()))

    def counted(moves: DataFrame) -> DataFrame:
        seen = F.when(F.col("seen_ms") != NOT_SEEN, F.timestamp_millis("seen_ms"))
        between_neighbours = moves.filter(cell_distance("from_cell", "to_cell") == 1).select(
            "from_cell", "to_cell", "change", F.unix_seconds(pane_start(F.timestamp_millis("ms"), slide_s)).alias("pane_s"), seen.alias("_seen"))
        # moves of a pane that count for the same windows are added up before they are copied to these
        first_end = F.greatest(F.col("pane_s") + slide_s, first_open_end(slide_s, lateness_s))
        panes = (between_neighbours.withColumn("first_end_s", first_end).filter(F.col("first_end_s") <= F.col("pane_s") + size_s)
                 .groupBy("from_cell", "to_cell", "pane_s", "first_end_s").agg(F.sum("change").alias("change")))
        ends = F.sequence("first_end_s", F.col("pane_s") + size_s, F.lit(slide_s).cast("long"))
        return (panes.select("from_cell", "to_cell", "change", F.explode(ends).alias("end_s"))
                .groupBy(F.timestamp_seconds("end_s").alias("window_end"), "from_cell", "to_cell")
                .agg(F.sum("change").alias("change")).filter("change != 0"))

    def changed_results(batch_id: int, changes: DataFrame) -> None:
        first, last = changes.agg(F.min("window_end"), F.max("window_end")).first()
        counts = all_changes(spark, folder, EDGES).filter(F.col("window_end").between(F.lit(first), F.lit(last)) & (F.col("batch_id") <= batch_id))
        touched = counts.join(changes.select("window_end", "from_cell").distinct(), ["window_end", "from_cell"], "left_semi")
        publish(batch_id, busiest_ways(added_up(touched)))

    return run_keyed(spark, stream, folder, vehicle_keys(), narrow, CellTracker(), MOVE, counted, every_s, publish and changed_results)


def flow_results(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_ways(added_up(all_changes(spark, folder, EDGES)))
