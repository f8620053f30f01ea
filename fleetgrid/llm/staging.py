"""Tables that a job writes on its way, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.session import checkpoint_path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once and read it back.

    Lost executors then cost a read instead of the work before it, and a join
    sees a plain table: both its sides are exchanged, so Spark can split a hot key.
    """
    path = checkpoint_path(df.sparkSession, "llm-tables", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def body(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until `df` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name
