"""Sliding-window building blocks.

Sliding windows of `size` every `slide` copy each row into size/slide windows.
The helpers here first reduce rows to one per `slide`-long pane (a map-side
partial aggregate), and only then expand panes to the windows that contain
them, so the expansion works on reduced data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pane_start(ts: Column, slide_s: int) -> Column:
    """Start of the `slide_s`-second pane holding each timestamp (epoch-aligned)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / (slide_s * 1_000_000)) * slide_s)


def window_ends_of_pane(pane: Column, size_s: int, slide_s: int) -> Column:
    """Ends of the windows [end - size, end) that contain the whole pane."""
    steps = size_s // slide_s
    return F.transform(F.sequence(F.lit(1), F.lit(steps)),
                       lambda n: F.timestamp_seconds(F.unix_seconds(pane) + n * slide_s))


def window_ends_of(ts: Column, size_s: int, slide_s: int) -> Column:
    """Ends (multiples of slide) of every window [end - size, end) holding `ts`."""
    return window_ends_of_pane(pane_start(ts, slide_s), size_s, slide_s)


def latest_per_window(df: DataFrame, keys: Sequence[str], ts: str, seq: str,
                      values: Sequence[str], size_s: int, slide_s: int) -> DataFrame:
    """Per (window_end, keys): the values of the row with the greatest (ts, seq).

    Rows are first reduced to the latest row per key and pane. A pane's row is
    then the window's latest for exactly the window ends from the pane's end up
    to the next non-empty pane of the key (or the window size), so each pane
    expands to those windows only and no second aggregation is needed.
    Rows whose key has a null each stay on their own (keyed by their seq).
    Result columns: window_end, keys..., ts, seq, values...
    """
    from fleetgrid.operators.sequences import DEFAULT_CHUNK_S
    from pyspark.sql import Window
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    carried = [ts, seq] + [v for v in values if v not in (ts, seq)]
    row = F.struct(*[F.col(c) for c in carried])
    order = F.struct(F.col(ts), F.col(seq))
    panes = (df.select(*keys, *carried)
             .withColumn("_solo", F.when(null_key, F.col(seq)))
             .withColumn("_pane", pane_start(F.col(ts), slide_s))
             .groupBy("_pane", "_solo", *keys)
             .agg(F.max_by(row, order).alias("_row")))
    # a pane's next pane matters only within `size_s`, so each hour's first
    # `size_s` of panes are also copied to the previous hour as look-ahead rows
    start_s = F.unix_seconds("_pane")
    chunk = F.floor(start_s / DEFAULT_CHUNK_S)
    chunks = F.when(start_s - chunk * DEFAULT_CHUNK_S < size_s, F.array(chunk, chunk - 1)).otherwise(F.array(chunk))
    spread = panes.select("*", F.posexplode(chunks).alias("_copy", "_chunk"))
    w = Window.partitionBy(F.struct("_solo", *keys), "_chunk").orderBy("_pane")
    linked = (spread.withColumn("_next", F.lead("_pane").over(w)).filter(F.col("_copy") == 0))
    last_end = F.least(F.coalesce(F.unix_seconds("_next"), start_s + size_s), start_s + size_s)
    ends = F.transform(F.sequence(start_s + slide_s, last_end, F.lit(slide_s)), lambda e: F.timestamp_seconds(e))
    return linked.select(F.explode(ends).alias("window_end"), *keys,
                         *[F.col("_row." + c).alias(c) for c in carried])


def latest_per_window_by_expansion(df: DataFrame, keys: Sequence[str], ts: str, seq: str,
                                   values: Sequence[str], size_s: int, slide_s: int) -> DataFrame:
    """The same result as latest_per_window, by expanding every pane to all its windows."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    carried = [ts, seq] + [v for v in values if v not in (ts, seq)]
    row = F.struct(*[F.col(c) for c in carried])
    order = F.struct(F.col(ts), F.col(seq))
    panes = (df.select(*keys, *carried)
             .withColumn("_solo", F.when(null_key, F.col(seq)))
             .withColumn("_pane", pane_start(F.col(ts), slide_s))
             .groupBy("_pane", "_solo", *keys)
             .agg(F.max_by(row, order).alias("_row")))
    windows = (panes
               .withColumn("window_end", F.explode(window_ends_of_pane(F.col("_pane"), size_s, slide_s)))
               .groupBy("window_end", "_solo", *keys)
               .agg(F.max_by(F.col("_row"), F.struct(F.col("_row." + ts), F.col("_row." + seq))).alias("_row")))
    return windows.select("window_end", *keys, *[F.col("_row." + c).alias(c) for c in carried])
