"""Stream jobs that keep what they need of each vehicle or destination in Spark's state store.

Two queries follow each other. The first is the gate of `runner`: it labels rows with the
greatest event time before them and stages them, all rows of a key in one file of a batch.
The second reads the staged files and keeps state per key, so the work of a batch depends
on its own rows and not on how much history lies behind it.

Jobs on the same rows can share a gate, so that these are labelled and staged once. Jobs that
compute windows can stand behind it too.

Results are changes: a row with `change` 1 is new, one with -1 takes an earlier row back,
because a row that came later belongs before it. What remains is the result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType

from fleetgrid.operators import ordering
from fleetgrid.streaming.runner import BatchContext, run_gated, write_results

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """These settings while a query starts, which keeps them; then the session's own again."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def state_partitions(spark: SparkSession, waiting: int) -> int:
    """As many as cores, because each has its own store and worker, but more if so many rows wait that each would get too many.

    Spark keeps the number that a query first started with.
    """
    cores = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    return max(cores, -(-waiting // (4 * ordering.ROWS_PER_TASK)))


def packed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for the rows that a key has in a part of the data, with their values as arrays.

    Rows pass one by one to the workers that keep state, so few with much in each are quicker.
    """
    fields = [field.name for field in rows.schema if field.name not in keys]
    schema = StructType([*[rows.schema[key] for key in keys], *[StructField(name, ArrayType(rows.schema[name].dataType)) for name in fields]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.take(pc.sort_indices(batch, sort_keys=[(key, "ascending") for key in keys]))
            new = np.zeros(batch.num_rows, bool)
            new[0] = True
            for key in keys:
                after, before = batch[key][1:], batch[key][:-1]
                new[1:] |= pc.fill_null(pc.not_equal(after, before), False).to_numpy(zero_copy_only=False)
                new[1:] |= pc.not_equal(after.is_null(), before.is_null()).to_numpy(zero_copy_only=False)
            first = np.flatnonzero(new)
            offsets = pa.array(np.append(first, batch.num_rows), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch[key].take(pa.array(first)) for key in keys] + [pa.ListArray.from_arrays(offsets, batch[name]) for name in fields], [*keys, *fields])

    return rows.mapInArrow(pack, schema)


def unpacked(rows: Iterable[pd.DataFrame], fields: list[str]) -> list[np.ndarray]:
    """These columns of a key's rows, from `packed` ones."""
    frames = list(rows)
    return [np.concatenate([values for frame in frames for values in frame[field]]) for field in fields]


@dataclass(frozen=True)
class Gate:
    """A running query that labels a stream's rows and stages them for the queries behind it."""

    query: StreamingQuery
    staged: str          # folder of the staged rows
    schema: StructType   # of the staged rows
    every_s: int | None


def start_gate(spark: SparkSession, stream: DataFrame, folder: str, keys: dict[str, Column], every_s: int | None = None) -> Gate:
    """Start a gate: to the end of the available input, or again `every_s` seconds for ever."""
    schema = StructType([*stream.schema, StructField("_seen", TimestampType())])
    query = run_gated(spark, stream, folder, lambda ctx: None, wait=False, every_s=every_s, together=list(keys.values()))
    return Gate(query, os.path.join(folder, "staged"), schema, every_s)


def follow(spark: SparkSession, gate: Gate) -> DataFrame:
    """The rows that a gate stages, as a stream."""
    nothing = spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in gate.schema])
    nothing.write.mode("ignore").parquet(os.path.join(gate.staged, "batch_id=-1"))  # a stream needs its folder
    return spark.readStream.schema(gate.schema).parquet(gate.staged)


class Chain:
    """The gate and the query behind it, used like one streaming query."""

    def __init__(self, gate, start_second: Callable[[], Any], together: bool):
        self.gate, self.start_second = gate, start_second
        self.second = start_second() if together else None

    def pass_gate(self) -> None:
        """Wait for a gate that ends, then start the query behind it."""
        if self.second is None:
            self.gate.awaitTermination()
            self.second = self.start_second()

    def awaitTermination(self) -> None:
        self.pass_gate()
        self.gate.awaitTermination()
        self.second.awaitTermination()

    def stop(self) -> None:
        for query in (self.gate, self.second):
            if query is not None:
                query.stop()

    @property
    def isActive(self) -> bool:
        return self.gate.isActive or (self.second is not None and self.second.isActive)

    @property
    def lastProgress(self):
        return None if self.second is None else self.second.lastProgress


def await_all(queries: list) -> None:
    """Wait until all have read the available input; those behind gates work at the same time."""
    try:
        for query in queries:
            if isinstance(query, Chain):
                query.pass_gate()
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_windows(spark: SparkSession, gate: Gate, folder: str, step: Callable[[BatchContext], DataFrame],
                publish: Callable[[BatchContext, DataFrame], None] | None = None, ts: str = "event_time") -> Chain:
    """Start a job of `runner` behind a gate: `step` computes the windows that newly staged rows touch, from all staged rows.

    `publish` is that of `run_gated`. Only the times of new rows are in the `rows` of the step's context.
    """
    def handle(times: DataFrame, batch_id: int) -> None:
        lo, hi, count = times.agg(F.min(ts), F.max(ts), F.count(F.lit(1))).first()
        if count:
            write_results(BatchContext(spark, batch_id, folder, times, lo, hi, count=count, source=gate.staged), step, publish)

    def start_second():
        writer = (follow(spark, gate).select(ts, "_seen").writeStream.foreachBatch(handle)
                  .option("checkpointLocation", os.path.join(folder, "checkpoint")))
        return (writer.trigger(availableNow=True) if gate.every_s is None else writer.trigger(processingTime=f"{gate.every_s} seconds")).start()

    return Chain(gate.query, start_second, together=gate.every_s is not None)


def run_keyed(spark: SparkSession, stream: DataFrame | Gate, folder: str, keys: dict[str, Column], prepare: Callable[[DataFrame], DataFrame],
              processor: StatefulProcessor, schema: str, finish: Callable[[DataFrame], DataFrame] = lambda changes: changes,
              every_s: int | None = None, publish: Callable[[int, DataFrame], None] | None = None) -> Chain:
    """Start a keyed stream job: to the end of the available input, or again `every_s` seconds for ever.

    Give a gate instead of a stream to stand behind one that other jobs use. It must stage the rows of a key together, and its `every_s` holds.
    `keys` are the keys by name, as expressions over the stream's rows. `prepare` gives the staged rows these columns and narrows them, `processor` turns them into rows of `schema`, and `finish` into the changes
    that are written. A repeated batch replaces its earlier changes. `publish` gets the changes of every batch.
    """
    gate = stream if isinstance(stream, Gate) else start_gate(spark, stream, folder, keys, every_s)

    def write(changes: DataFrame, batch_id: int) -> None:
        target = os.path.join(folder, "changes", f"batch_id={batch_id}")
        changes = finish(changes)
        changes.write.mode("overwrite").parquet(target)
        if publish is not None:
            publish(batch_id, spark.read.schema(changes.schema).parquet(target))

    def start_second():
        rows = prepare(follow(spark, gate))
        partitions = state_partitions(spark, 0 if gate.every_s is not None else spark.read.schema(gate.schema).parquet(gate.staged).count())
        with settings(spark, {PROVIDER: ROCKSDB, PARTITIONS: str(partitions)}):
            writer = (rows.groupBy(*keys).transformWithStateInPandas(processor, schema, "Append", "None")
                      .writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(folder, "keyed-checkpoint")))
            writer = writer.trigger(availableNow=True) if gate.every_s is None else writer.trigger(processingTime=f"{gate.every_s} seconds")
            return writer.start()

    return Chain(gate.query, start_second, together=gate.every_s is not None)


def vehicle_keys() -> dict[str, Column]:
    return {"operator": F.col("vehicle.operator"), "number": F.col("vehicle.number")}


def added_up(changes: DataFrame) -> DataFrame:
    """What the changes leave: every different row with its sum of changes."""
    columns = [c for c in changes.columns if c not in ("change", "batch_id")]
    return changes.groupBy(*columns).agg(F.sum("change").alias("change")).filter("change > 0")


def all_changes(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(os.path.join(folder, "changes"))
    except AnalysisException:
        return spark.createDataFrame([], schema)
