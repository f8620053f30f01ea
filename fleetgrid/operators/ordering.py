"""Order-dependent quantities over a whole table without a single-task window.

A window with no partition runs in one task. Here a table is cut into ranges
of its ordering column; each range is computed in parallel and a small table of
per-range summaries (one row per range), scanned once in order, supplies what
came before each range. That table is joined back without a forced broadcast,
so Spark broadcasts it only when its measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ROWS_PER_TASK = 500_000


def dealt(df: DataFrame, rows: int, *keys: Column | str, per_task: int | None = None) -> DataFrame:
    """`df`, of about so many rows, dealt by `keys` so that no task gets many more than `per_task`, or ROWS_PER_TASK.

    Neither the size of a file's parts nor the session's number of shuffle partitions sees to that when a
    table grows. A table for one task stays as it is.
    """
    per_task = per_task or ROWS_PER_TASK
    if rows <= per_task:
        return df
    session = df.sparkSession
    cores = min(int(session.conf.get("spark.sql.shuffle.partitions")), session.sparkContext.defaultParallelism)
    return df.repartition(max(cores, -(-rows // per_task)), *keys)


def dealt_to_sort(df: DataFrame, rows: int, *keys: Column | str) -> DataFrame:
    """`dealt` for rows that each task sorts. A sort holds all rows of its task in memory, so they are a third as many."""
    return dealt(df, rows, *keys, per_task=max(1, ROWS_PER_TASK // 3))


def join_one(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast equi-join)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def sqrt_bucket(df: DataFrame, col: str, min_size: int = 4096) -> Column:
    """Ranges of `col` about sqrt(span) wide: each range's window and the scan over
    the ranges then hold about the same number of rows."""
    return range_bucket(col, *df.agg(F.min(col), F.max(col)).first(), min_size)


def range_bucket(col: str, lo: int | None, hi: int | None, min_size: int = 4096) -> Column:
    """The ranges of `sqrt_bucket` where the smallest and greatest value are known."""
    if lo is None:
        return F.lit(0)
    size = max(min_size, int((hi - lo + 1) ** 0.5))
    return F.floor((F.col(col) - F.lit(lo)) / size)


def with_running_max_before(df: DataFrame, order: str, value: str, out: str, bucket: Column, rows: int = 0) -> DataFrame:
    """`out` = the greatest `value` among rows with a smaller `order` (null for the first).

    Rows with an equal `order` (identical copies) do not see each other. Give the number of `rows` if it is
    known, so that a large table is dealt to more tasks.
    """
    b = df.withColumn("_bucket", bucket)
    per_bucket = b.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    prefix = per_bucket.withColumn(
        "_before", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
    w = Window.partitionBy("_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local = dealt_to_sort(b, rows, "_bucket").withColumn("_local", F.max(value).over(w))
    # one row per bucket: Spark broadcasts it when its measured size allows
    return (local.join(prefix.select("_bucket", "_before"), "_bucket")
            .withColumn(out, F.greatest("_local", "_before")).drop("_bucket", "_local", "_before"))


def with_global_rank(df: DataFrame, order: list[str], out: str, bucket: Column) -> DataFrame:
    """`out` = 1-based position of each row in `order` over the whole table.

    `bucket` must be monotone in `order` (e.g. a time slice of the first column).
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    w = Window.partitionBy("_bucket").orderBy(*order)
    return (b.withColumn("_rn", F.row_number().over(w))
            .join(offsets.select("_bucket", "_offset"), "_bucket")
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_offset"))
