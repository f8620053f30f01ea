"""Ordered per-key computations that stay parallel when one key is huge.

A window partitioned by vehicle alone would send all rows of a vehicle to one
task. These helpers partition by (key, time chunk) instead and stitch the
chunks together with a small per-chunk summary, so a key holding a large share
of the data is spread over many tasks while the result stays exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_S = 3600


def time_chunk(ts_col: str, chunk_s: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / (chunk_s * 1_000_000)).cast("long")


def with_previous(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str,
                  out: str, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Adds `out` = `value` of the previous row of the same key in (ts, seq) order.

    Rows are windowed per (key, chunk); the first row of a chunk takes the last
    value of the nearest earlier non-empty chunk of its key, from a small
    per-chunk table joined back. Keys are compared as one struct, so null keys
    form a group of their own.
    """
    keyed = df.withColumn("_k", F.struct(*keys)).withColumn("_chunk", time_chunk(ts, chunk_s))
    w = Window.partitionBy("_k", "_chunk").orderBy(F.col(ts), F.col(seq))
    local = (keyed.withColumn("_lag", F.lag(F.col(value)).over(w))
             .withColumn("_first", F.row_number().over(w) == 1)
             .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    last_of_chunk = local.filter(F.col("_is_last")).select("_k", "_chunk", F.col(value).alias("_last"))
    carry = (last_of_chunk
             .withColumn("_carry", F.lag("_last").over(Window.partitionBy("_k").orderBy("_chunk")))
             .select("_k", "_chunk", "_carry"))
    return (local.join(carry, ["_k", "_chunk"], "left")
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_k", "_chunk", "_lag", "_first", "_is_last", "_carry"))


def with_halo(df: DataFrame, ts: str, chunk_s: int, halo_s: int) -> DataFrame:
    """Assigns each row to its time chunk and also, as a look-ahead copy, to the
    previous chunk when it lies within `halo_s` of its chunk's start.

    Adds `_chunk` and `_own` (false on look-ahead copies).
    """
    chunk = time_chunk(ts, chunk_s)
    offset_us = F.unix_micros(F.col(ts)) - chunk * (chunk_s * 1_000_000)
    chunks = F.when(offset_us < halo_s * 1_000_000, F.array(chunk, chunk - 1)).otherwise(F.array(chunk))
    return (df.withColumn("_chunks", chunks)
            .select("*", F.posexplode("_chunks").alias("_pos", "_chunk"))
            .withColumn("_own", F.col("_pos") == 0)
            .drop("_chunks", "_pos"))


def carry_forward(df: DataFrame, keys: Sequence[str], chunk: str, order: str, value: str, out: str) -> DataFrame:
    """Adds `out` = the last non-null `value` at or before each row of its key, in `order`.

    Rows are windowed per (key, chunk); a chunk's leading rows take the last
    non-null value of the nearest earlier chunk that has one, found with a
    window over the small table of chunks and joined back.
    """
    keyed = df.withColumn("_k", F.struct(*keys))
    ordered = Window.partitionBy("_k", chunk).orderBy(order)
    local = (keyed.withColumn("_own", F.last(F.col(value), ignorenulls=True).over(
                 ordered.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_is_last", F.lead(F.lit(1)).over(ordered).isNull()))
    chunks = local.filter(F.col("_is_last")).select("_k", chunk, F.col("_own").alias("_last"))
    earlier = Window.partitionBy("_k").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier)).select("_k", chunk, "_carry")
    return (local.join(carry, ["_k", chunk], "left")
            .withColumn(out, F.coalesce(F.col("_own"), F.col("_carry")))
            .drop("_k", "_own", "_is_last", "_carry"))


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
              chunk: str) -> DataFrame:
    """Adds `out` = `value` of the next row of the same key in `order` (null for the last).

    Rows are windowed per (key, chunk); the last row of a chunk takes the first
    value of the nearest later non-empty chunk of its key.
    """
    keyed = df.withColumn("_k", F.struct(*keys))
    w = Window.partitionBy("_k", chunk).orderBy(*[F.col(c) for c in order])
    local = (keyed.withColumn("_lead", F.lead(F.col(value)).over(w))
             .withColumn("_is_first", F.lag(F.lit(1)).over(w).isNull()))
    first_of_chunk = local.filter(F.col("_is_first")).select("_k", chunk, F.col(value).alias("_first"))
    carry = (first_of_chunk
             .withColumn("_carry", F.lead("_first").over(Window.partitionBy("_k").orderBy(chunk)))
             .select("_k", chunk, "_carry"))
    return (local.join(carry, ["_k", chunk], "left")
            .withColumn(out, F.coalesce(F.col("_lead"), F.col("_carry")))
            .drop("_k", "_lead", "_is_first", "_carry"))


def with_prior_max(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], value: str,
                   out: str) -> DataFrame:
    """Adds `out` = the greatest `value` over earlier rows of the same key in `order` (null for the first).

    Computed per (key, chunk) and completed with the maxima of the key's earlier
    chunks, taken from a small per-chunk table.
    """
    keyed = df.withColumn("_k", F.struct(*keys))
    ordered = Window.partitionBy("_k", chunk).orderBy(*[F.col(c) for c in order])
    local = (keyed.withColumn("_local", F.max(F.col(value)).over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_chunk_max", F.max(F.col(value)).over(Window.partitionBy("_k", chunk)))
             .withColumn("_is_first", F.lag(F.lit(1)).over(ordered).isNull()))
    chunks = local.filter(F.col("_is_first")).select("_k", chunk, "_chunk_max")
    earlier = Window.partitionBy("_k").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunks.withColumn("_prefix", F.max("_chunk_max").over(earlier)).select("_k", chunk, "_prefix")
    return (local.join(prefix, ["_k", chunk], "left")
            .withColumn(out, F.greatest(F.col("_local"), F.col("_prefix")))
            .drop("_k", "_local", "_chunk_max", "_is_first", "_prefix"))
