"""Ride-pooling jobs over the ride-order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgrid.operators import pooling
from fleetgrid.sources.tables import read_table


def ride_pooling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickups of up to three riders per destination, or five seconds after the first."""
    return pooling.pool_orders(read_table(spark, base_dir, "ride_orders"))
