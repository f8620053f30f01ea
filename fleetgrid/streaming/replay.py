"""Replay of the archived feed: a stream whose offset is the rank of the last message replayed."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from fleetgrid.operators.ordering import with_global_rank
from fleetgrid.streaming.jobs import feed_archive_job
from fleetgrid.streaming.runner import job_folder


class RankReader(SimpleDataSourceStreamReader):
    """Hands out the ranks up to `last`, `size` at a time, as one row (first, last) per micro-batch."""

    def __init__(self, last: int, size: int):
        self.last, self.size = last, size

    def initialOffset(self) -> dict:
        return {"rank": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = {"rank": max(start["rank"], min(start["rank"] + self.size, self.last))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(start["rank"] + 1, end["rank"])] if end["rank"] > start["rank"] else [])


class ReplayRanks(DataSource):
    """Streaming source `replay_ranks` with the options `last` and `size`.

    Only ranks pass through it; the messages themselves stay in Spark's tables.
    """

    @classmethod
    def name(cls) -> str:
        return "replay_ranks"

    def schema(self) -> str:
        return "first long, last long"

    def simpleStreamReader(self, schema) -> RankReader:
        return RankReader(int(self.options["last"]), int(self.options["size"]))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that an earlier run may have written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def rank_archive(spark: SparkSession, archive: DataFrame, folder: str, skip: int, size: int) -> int:
    """Rank the messages not ranked yet by (received_at, seq), after all earlier ones; returns the last rank.

    The first run leaves out the first `skip` messages for good. Messages are stored by
    slices of `size` ranks, so a micro-batch opens one or two slices only.
    """
    path, skipped_path = os.path.join(folder, "ranked"), os.path.join(folder, "skipped")
    ranked, skipped = _stored(spark, path), _stored(spark, skipped_path)
    before = 0
    if ranked is not None:
        before = ranked.agg(F.max("replay_index")).first()[0] or 0
        archive = archive.join(ranked.select("seq"), "seq", "left_anti").join(skipped, "seq", "left_anti")
    order = with_global_rank(archive, ["received_at", "seq"], "_rank", F.floor(F.unix_seconds("received_at") / 60))
    if ranked is None:
        order.filter(F.col("_rank") <= skip).select("seq").write.mode("overwrite").parquet(skipped_path)
        order = order.filter(F.col("_rank") > skip).withColumn("_rank", F.col("_rank") - skip)
    index = (F.col("_rank") + before).cast("long")
    (order.select("seq", index.alias("replay_index"), "received_at", "topic", "payload",
                  F.floor((index - 1) / size).cast("long").alias("slice"))
     .write.mode("append").partitionBy("slice").parquet(path))
    ranked = _stored(spark, path)
    return 0 if ranked is None else ranked.agg(F.max("replay_index")).first()[0] or 0


def feed_replay_job(spark: SparkSession, base_dir: str, skip: int = 0, slice_rows: int = 50_000) -> DataFrame:
    """Stream job: replay the archive in receipt order after skipping `skip` messages.

    Each micro-batch delivers the next `slice_rows` messages. The stream's checkpoint holds
    the rank reached, so a restart goes on with the next one, and a repeated micro-batch
    replaces its own messages. Messages archived since the last run follow those replayed before.
    """
    archive = feed_archive_job(spark, base_dir)
    folder = job_folder(spark, f"feed_replay_after{skip}_by{slice_rows}", os.path.abspath(base_dir))
    last = rank_archive(spark, archive, folder, skip, slice_rows)
    columns = ["seq", "replay_index", "received_at", "topic", "payload"]
    if last == 0:
        return archive.withColumn("replay_index", F.lit(0).cast("long")).select(*columns).limit(0)
    ranked = spark.read.parquet(os.path.join(folder, "ranked"))
    out = os.path.join(folder, "replayed")

    def deliver(ranks: DataFrame, batch_id: int) -> None:
        for first, final in ranks.collect():  # one row
            due = F.col("slice").between((first - 1) // slice_rows, (final - 1) // slice_rows) & F.col("replay_index").between(first, final)
            ranked.filter(due).select(*columns).write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    spark.dataSource.register(ReplayRanks)
    query = (spark.readStream.format("replay_ranks").option("last", last).option("size", slice_rows).load()
             .writeStream.foreachBatch(deliver).option("checkpointLocation", os.path.join(folder, "checkpoint")).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.parquet(out).select(*columns)
