"""Latency tracking: pair analytics results with the input probes they echo.

A probe is an input message (topic input.*) in its own hexagon cell; a result
(topic analytics.<job>) for that cell belongs to the latest earlier probe of
the cell. Only each job's first result per probe counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.operators.analytics import nearest_ranks
from fleetgrid.operators.sequences import carry_forward

INGRESS_PREFIX = "input."
EGRESS_PREFIX = "analytics."


def probe_matches(log: DataFrame, chunk: int = 100_000) -> DataFrame:
    """(ingress_seq, job, egress_seq, geocell, four stamps) per probe and job.

    The as-of lookup is a carried-forward value per cell in seq order, computed
    per (cell, seq range) so that a busy cell is spread over many tasks.
    """
    tagged = (log.filter(F.col("topic").startswith(INGRESS_PREFIX) | F.col("topic").startswith(EGRESS_PREFIX))
              .withColumn("_ingress", F.when(F.col("topic").startswith(INGRESS_PREFIX),
                                             F.struct("seq", "received_ms", "handled_ms")))
              .withColumn("_chunk", F.floor(F.col("seq") / chunk)))
    # latest ingress row at or before each row, per cell, in seq order
    carried = carry_forward(tagged, ["geocell"], "_chunk", "seq", "_ingress", "_probe")
    egress = carried.filter(F.col("topic").startswith(EGRESS_PREFIX) & F.col("_probe").isNotNull())
    egress = egress.withColumn("job", F.expr(f"substring(topic, {len(EGRESS_PREFIX) + 1})"))
    first = egress.groupBy(F.col("_probe.seq").alias("ingress_seq"), "job").agg(
        F.min_by(F.struct("seq", "geocell", "received_ms", "handled_ms", "_probe"), F.col("seq")).alias("m"))
    return first.select(
        "ingress_seq", "job",
        F.col("m.seq").alias("egress_seq"), F.col("m.geocell").alias("geocell"),
        F.col("m._probe.received_ms").alias("ingress_received_ms"),
        F.col("m._probe.handled_ms").alias("ingress_handled_ms"),
        F.col("m.received_ms").alias("egress_received_ms"),
        F.col("m.handled_ms").alias("egress_handled_ms"))


def probe_latencies(matches: DataFrame) -> DataFrame:
    """End-to-end latency of each matched probe and its three parts (ms)."""
    return matches.select(
        "ingress_seq", "job",
        (F.col("egress_handled_ms") - F.col("ingress_received_ms")).alias("latency_end_to_end"),
        (F.col("ingress_handled_ms") - F.col("ingress_received_ms")).alias("latency_ingestion_to_processing"),
        (F.col("egress_received_ms") - F.col("ingress_handled_ms")).alias("latency_processing"),
        (F.col("egress_handled_ms") - F.col("egress_received_ms")).alias("latency_processing_to_visualization"))


def latency_percentiles(latencies: DataFrame) -> DataFrame:
    """Nearest-rank p50/p90/p99 of end-to-end latency per job, with the sample count."""
    return nearest_ranks(latencies, ["job"], "latency_end_to_end").withColumnRenamed("rows", "n").drop("values")


def tracking_rows(matches: DataFrame) -> DataFrame:
    """The tracker's output rows: job, four stamps and the latencies."""
    return matches.select(
        "ingress_seq", "job",
        F.col("ingress_received_ms").alias("ingress_ingestion_timestamp"),
        F.col("ingress_handled_ms").alias("ingress_consumption_timestamp"),
        F.col("egress_received_ms").alias("egress_ingestion_timestamp"),
        F.col("egress_handled_ms").alias("egress_consumption_timestamp"),
    ).join(probe_latencies(matches), ["ingress_seq", "job"])
