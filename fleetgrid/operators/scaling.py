"""Load multiplication: replay several copies of a typed event feed.

Copy 0 is the feed itself. Copy i > 0 skips its first i * skip rows, shifts
operators by 100 * i and takes as its event time the newest copy-0 event time
seen so far (in seq order) plus a repeatable jitter of under 0.1 s, the way
simultaneous replays of one recording interleave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.operators.ordering import sqrt_bucket, with_global_rank, with_running_max_before



def scale_feed(events: DataFrame, factor: int = 4, skip: int = 0, jitter_ms: int = 99) -> DataFrame:
    bucket = sqrt_bucket(events, "seq")
    ranked = with_global_rank(events, ["seq"], "_rank", bucket)
    seen = with_running_max_before(ranked, "seq", "event_time", "_seen_max", bucket)
    newest = F.greatest(F.col("_seen_max"), F.col("event_time"))
    copies = seen.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(factor - 1))))
    copies = copies.filter(F.col("_rank") > F.col("copy") * skip)
    jitter = (F.abs(F.xxhash64("seq", "copy")) % (2 * jitter_ms + 1)) - jitter_ms
    shifted = F.timestamp_micros(F.unix_micros(newest) + jitter * 1000)
    return copies.select(
        F.col("copy").cast("int").alias("copy"), "seq",
        (F.col("operator") + F.col("copy") * 100).cast("int").alias("operator"),
        "event_type", "number", "latitude", "longitude",
        F.when(F.col("copy") == 0, F.col("event_time")).otherwise(shifted).alias("event_time"))
