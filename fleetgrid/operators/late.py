"""Late-data handling for tumbling windows, with an exact cut-off.

A row arrives too late for its window when the window's last instant plus the
allowed lateness is not after the greatest event time seen before it (rows in
seq order). The running maximum is computed per seq range and stitched, so no
single task sees the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.operators.ordering import sqrt_bucket, with_running_max_before



def label_late_rows(rows: DataFrame, size_s: int = 3, lateness_s: int = 4, delay_s: int = 0) -> DataFrame:
    """(seq, window_start, too_late, and the row's columns) once per distinct seq."""
    distinct = rows.dropDuplicates(["seq"])
    seen = with_running_max_before(distinct, "seq", "event_time", "_seen", sqrt_bucket(rows, "seq"))
    start_us = F.floor(F.unix_micros("event_time") / (size_s * 1_000_000)) * size_s * 1_000_000
    end_us = start_us + size_s * 1_000_000
    cutoff_us = end_us - 1000 + (lateness_s + delay_s) * 1_000_000
    return (seen.withColumn("window_start", F.timestamp_micros(start_us.cast("long")))
            .withColumn("too_late", F.coalesce(cutoff_us <= F.unix_micros("_seen"), F.lit(False)))
            .drop("_seen"))


def split_late(rows: DataFrame, size_s: int = 3, lateness_s: int = 4) -> tuple[DataFrame, DataFrame]:
    """(accepted, too_late) rows for two separate outputs."""
    labelled = label_late_rows(rows, size_s, lateness_s)
    return labelled.filter(~F.col("too_late")), labelled.filter(F.col("too_late"))
