"""Jobs that shape analytics results for the live map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.operators import analytics, serving
from fleetgrid.plans import telemetry
from fleetgrid.sources.tables import read_table


def significant_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay results whose 90th percentile is not negative."""
    return serving.significant_delays(telemetry.delay_distribution(spark, base_dir))


def significant_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow results traversed more than twice in their window."""
    return serving.significant_flows(telemetry.flow_direction(spark, base_dir))


def delay_serving_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay results with epoch-ms timestamps and hexadecimal cell ids."""
    return serving.delay_view(telemetry.delay_distribution(spark, base_dir))


def emergency_stop_serving_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emergency stops with epoch-ms timestamps and short measure names."""
    return serving.emergency_stop_view(telemetry.emergency_stops(spark, base_dir))


def live_vehicle_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest vehicle count per cell as of the newest result, expiring after 10 s."""
    positions = serving.rows_on_show(read_table(spark, base_dir, "vehicle_positions"), size_s=30)
    return serving.live_view(analytics.vehicle_distribution(positions), "geocell").select("geocell", "window_end", "vehicle_count")


def layer_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Colour-scale domains of the vehicle and delay layers of the live map."""
    scheduled = read_table(spark, base_dir, "stop_arrivals").filter(F.col("scheduled_arrival").isNotNull())
    delays = serving.live_view(analytics.delay_distribution(serving.rows_on_show(scheduled, size_s=300)), "geocell")
    return (serving.layer_extent(live_vehicle_view(spark, base_dir), "vehicle-distribution", "vehicle_count")
            .unionByName(serving.layer_extent(delays, "delay-distribution", "p90")))
