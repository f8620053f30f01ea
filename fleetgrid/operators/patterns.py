"""Emergency-stop detection: a cruising vehicle that brakes to a stop within 10 s.

Two readings of the pattern, per vehicle in (event_time, seq) order:

relaxed  rows i < j with j >= i + 2, speed[i] >= cruise, acceleration[i+1] < 0,
         acceleration[j-1] < 0, speed[j] < stop and ts[j] - ts[i] < within;
         the rows in between may be anything.
strict   rows i+1..j-1 all brake and j is the first row after i that does not.

Matches never overlap: the earliest start wins with its earliest end, and the
next match starts after that end.

Candidates are found per (vehicle, hour) with a look-ahead copy of the next
hour's first seconds, using a window over the following `within` of rows and
native array functions. Overlaps are then dropped among the candidates (few)
by one streaming pass per island of overlapping candidates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.session import checkpoint_root
from fleetgrid.operators.sequences import DEFAULT_CHUNK_S, carry_forward, with_halo, with_prior_max

OUTPUT = ["stop_seq", "operator", "number", "vehicle_type", "event_time", "latitude", "longitude",
          "speed_diff", "max_deceleration"]


def emergency_stops(positions: DataFrame, cruise: float = 10.0, stop: float = 1.0, within_s: int = 10,
                    strict: bool = False, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """One row per match (see the module notes)."""
    within_ms = within_s * 1000
    rows = positions.select(
        "seq", "event_time",
        F.col("vehicle.operator").alias("operator"),
        F.col("vehicle.number").alias("number"),
        F.col("vehicle.type").alias("vehicle_type"),
        "latitude", "longitude", "speed", "acceleration")
    chunked = with_halo(rows, "event_time", chunk_s, within_s)
    part = ["operator", "number", "_chunk"]
    ordered = Window.partitionBy(*part).orderBy("event_time", "seq")
    # identical repeated rows are adjacent in this order: keep one
    deduped = (chunked.withColumn("_prev_seq", F.lag("seq").over(ordered))
               .filter(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
               .withColumn("_ms", F.unix_millis("event_time")))
    ahead = Window.partitionBy(*part).orderBy("_ms").rangeBetween(0, within_ms - 1)
    # (_ms, seq) lead the struct so the native struct order is (event_time, seq)
    row = F.struct("_ms", "seq", "event_time", "speed", "acceleration", "latitude", "longitude")
    with_next = (deduped
                 .withColumn("_next_acc", F.lead("acceleration").over(ordered))
                 .withColumn("_next_seq", F.lead("seq").over(ordered)))
    # following rows within the time bound, in order; the start row itself is first
    cands = (with_next.withColumn("_ahead", F.collect_list(row).over(ahead))
             .filter(F.col("_own") & (F.col("speed") >= cruise) & (F.col("_next_acc") < 0)))
    cands = cands.withColumn("_ahead", F.filter(
        F.array_sort(F.col("_ahead")),
        lambda r: (r["_ms"] > F.col("_ms")) | ((r["_ms"] == F.col("_ms")) & (r["seq"] >= F.col("seq")))))
    # positions p (1-based) in _ahead: p = 1 is row i
    idx = F.filter(F.sequence(F.lit(1), F.greatest(F.size("_ahead"), F.lit(1))), lambda p: p >= 3)

    def acc_at(p):
        return F.try_element_at(F.col("_ahead"), p)["acceleration"]

    if strict:
        # the first non-braking row after the start ends the run; it must be stopped
        ends = F.slice(F.filter(idx, lambda p: acc_at(p) >= 0), 1, 1)
        ends = F.filter(ends, lambda p: F.try_element_at(F.col("_ahead"), p)["speed"] < stop)
    else:
        ends = F.filter(idx, lambda p: (acc_at(p - 1) < 0) & (F.try_element_at(F.col("_ahead"), p)["speed"] < stop))
    matched = (cands.withColumn("_end", F.try_element_at(ends, F.lit(1)))
               .filter(F.col("_end").isNotNull())
               .withColumn("_j", F.try_element_at(F.col("_ahead"), F.col("_end")))
               .withColumn("_between", F.slice(F.col("_ahead"), 2, F.col("_end") - 2))
               .select(*part, F.col("seq").alias("_i_seq"), F.col("_ms").alias("_i_ms"),
                       F.col("speed").alias("_i_speed"), "vehicle_type", "_j",
                       F.array_min(F.transform("_between", lambda r: r["acceleration"])).alias("max_deceleration")))
    # the matches feed several branches below; a reliable checkpoint in the shared
    # checkpoint folder keeps the candidate search from running once per branch
    checkpoint_root(positions.sparkSession)
    return non_overlapping(matched.checkpoint(eager=True))


def _keep_greedy(batches):
    """Keeps a candidate when it starts after the end of the last kept one of its island.

    Batches arrive sorted by island and start, so the last kept end is carried
    from batch to batch and no island is ever held whole.
    """
    last = None
    for pdf in batches:
        keep = np.zeros(len(pdf), dtype=bool)
        cols = zip(pdf["_opens"], pdf["_i_ms"], pdf["_i_seq"], pdf["_end_ms"], pdf["_end_seq"])
        for n, (opens, i_ms, i_seq, e_ms, e_seq) in enumerate(cols):
            if opens or last is None or (i_ms, i_seq) > last:
                keep[n] = True
                last = (e_ms, e_seq)
        yield pdf[keep]


def non_overlapping(matched: DataFrame) -> DataFrame:
    """Greedy choice of matches per vehicle: earliest start first, then after its end.

    Candidates are grouped into islands of mutually reachable overlaps (a new
    island starts when a start lies after every earlier end), found per
    (vehicle, hour) and stitched across hours. Islands are independent, so they
    are spread over tasks, and each is scanned in start order while streaming.
    """
    veh = ["operator", "number"]
    start = F.struct(F.col("_i_ms"), F.col("_i_seq"))
    end = F.struct(F.col("_j._ms").alias("_i_ms"), F.col("_j.seq").alias("_i_seq"))
    chunked = (matched.withColumn("_end", end).withColumn("_start", start)
               .withColumn("_mchunk", F.floor(F.col("_i_ms") / (DEFAULT_CHUNK_S * 1000))))
    # an island starts where a start lies after every earlier end of the vehicle
    prior = with_prior_max(chunked, veh, "_mchunk", ["_i_ms", "_i_seq"], "_end", "_prev_max_end")
    flagged = prior.withColumn("_new_start", F.when(
        F.col("_prev_max_end").isNull() | (F.col("_start") > F.col("_prev_max_end")), F.col("_start")))
    islands = carry_forward(flagged.withColumn("_ord", F.col("_start")), veh, "_mchunk", "_ord", "_new_start",
                            "_island")
    j_fields = ["_ms", "seq", "event_time", "speed", "latitude", "longitude"]
    flat = islands.select(
        *veh, F.col("_island._i_ms").alias("_island_ms"), F.col("_island._i_seq").alias("_island_seq"),
        "_i_ms", "_i_seq", F.col("_end._i_ms").alias("_end_ms"), F.col("_end._i_seq").alias("_end_seq"),
        "_i_speed", "vehicle_type", "max_deceleration", *[F.col(f"_j.{c}").alias(f"_j_{c}") for c in j_fields])
    # the island's first candidate opens it and resets the scan
    flat = flat.withColumn("_opens", (F.col("_i_ms") == F.col("_island_ms")) & (F.col("_i_seq") == F.col("_island_seq")))
    island_key = [*veh, "_island_ms", "_island_seq"]
    m = (flat.repartition(*island_key).sortWithinPartitions(*island_key, "_i_ms", "_i_seq")
         .mapInPandas(_keep_greedy, flat.schema))
    return m.select(
        F.col("_j_seq").alias("stop_seq"), "operator", "number", "vehicle_type",
        F.col("_j_event_time").alias("event_time"),
        F.col("_j_latitude").alias("latitude"),
        F.col("_j_longitude").alias("longitude"),
        (F.col("_i_speed") - F.col("_j_speed")).cast("float").alias("speed_diff"),
        F.col("max_deceleration").cast("float").alias("max_deceleration"))
