"""Ride pooling: group ride orders per destination into shared pickups.

Per destination, in (event_time, seq) order, a pickup opens at its first
order's time t0 and takes later orders before t0 + max_wait. It closes at its
max_riders-th order (pickup at that order's time) or at t0 + max_wait.

Which orders open a pickup is a left-to-right scan, but each order alone fixes
how far the next opener lies if it opens one: one row more for every one of
the next max_riders - 1 orders that is still inside its wait. These steps come
from native lead windows (per destination and hour, stitched across hours).
The scan is then split into blocks of at most `block_rows` orders: each block
works out its openers for every possible entry state (how many of its leading
rows still belong to a pickup opened before it) in one streaming pandas pass
over Arrow batches; the flagged rows are checkpointed, one small table of block
transitions links the blocks in order, and a join picks each block's real
outcome. No destination, hour or gap-free run
of orders is ever folded in one task; a pickup then groups at most max_riders
rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.operators.sequences import DEFAULT_CHUNK_S, time_chunk
from fleetgrid.session import checkpoint_root

ORDER_TYPE = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
PICKUP_SCHEMA = T.StructType([
    T.StructField("first_order_id", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("pickup_time", T.TimestampType()),
    T.StructField("rider_count", T.IntegerType()),
    T.StructField("orders", T.ArrayType(ORDER_TYPE)),
])


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders with a destination; a re-sent order (same id) counts once, as its smallest seq."""
    kept = orders.filter(F.col("destination").isNotNull())
    first = kept.groupBy("id").agg(F.min_by(F.struct("seq", "event_time", "name", "destination"), "seq").alias("o"))
    return first.select("id", "o.seq", "o.event_time", "o.name", "o.destination")


def _block_openers(max_riders: int):
    """Opener flags `_o{e}` of each row for every entry state e of its block.

    Entry state d means the block's first d rows still belong to a pickup opened
    in an earlier block; an opener with step s makes the next s - 1 rows
    members. Batches arrive sorted by block and order, so the scan state is
    carried from batch to batch and no block is ever held whole.
    """
    def run(batches):
        key, states = None, [0] * max_riders
        for pdf in batches:
            flags = np.zeros((len(pdf), max_riders), dtype=bool)
            blocks = zip(pdf["destination"], pdf["_chunk"], pdf["_sub"])
            for i, (block, step) in enumerate(zip(blocks, pdf["_step"].to_numpy())):
                if block != key:
                    key, states = block, list(range(max_riders))
                for e in range(max_riders):
                    if states[e] == 0:
                        flags[i, e] = True
                        states[e] = int(step) - 1
                    else:
                        states[e] -= 1
            for e in range(max_riders):
                pdf[f"_o{e}"] = flags[:, e]
            yield pdf
    return run


def _block_entries(max_riders: int):
    """Entry state of each block, following a destination's blocks in order from state 0."""
    def run(batches):
        dest, d = None, 0
        for pdf in batches:
            entries = np.zeros(len(pdf), dtype=np.int32)
            moves = pdf[[f"_x{e}" for e in range(max_riders)]].to_numpy()
            for i, destination in enumerate(pdf["destination"]):
                if destination != dest:
                    dest, d = destination, 0
                entries[i] = d
                d = int(moves[i, d])
            yield pd.DataFrame({"destination": pdf["destination"], "_chunk": pdf["_chunk"],
                                "_sub": pdf["_sub"], "_entry": entries})
    return run


def _with_following(rows: DataFrame, count: int) -> DataFrame:
    """Adds `_f1`.. `_f{count}`: the next `count` orders of the destination as (us, seq, id, name).

    Rows are windowed per (destination, hour chunk). Orders past the end of a
    chunk come from the first rows of the next `count` non-empty chunks, kept
    in a table with one small row per chunk.
    """
    member = F.struct("us", "seq", "id", "name")
    within = Window.partitionBy("destination", "_chunk").orderBy("us", "seq")
    local = rows.withColumn("_rn", F.row_number().over(within))
    if count == 0:
        return local
    for k in range(1, count + 1):
        local = local.withColumn(f"_l{k}", F.lead(member, k).over(within))
    heads = (local.filter(F.col("_rn") <= count)
             .groupBy("destination", "_chunk")
             .agg(F.array_sort(F.collect_list(F.struct("_rn", member.alias("m")))).alias("_h")))
    later = Window.partitionBy("destination").orderBy("_chunk")
    spill = heads.select("destination", "_chunk", F.slice(F.flatten(F.array(
        *[F.coalesce(F.lead("_h", k).over(later), F.array().cast(heads.schema["_h"].dataType))
          for k in range(1, count + 1)])), 1, count).alias("_spill"))
    joined = local.join(spill, ["destination", "_chunk"], "left")
    # a row with m following rows left in its chunk reads the rest from the later chunks
    left_in_chunk = sum(F.when(F.col(f"_l{k}").isNotNull(), 1).otherwise(0) for k in range(1, count + 1))
    for k in range(1, count + 1):
        joined = joined.withColumn(f"_f{k}", F.coalesce(
            F.col(f"_l{k}"), F.try_element_at("_spill", F.lit(k) - left_in_chunk)["m"]))
    return joined.drop("_spill", *[f"_l{k}" for k in range(1, count + 1)])


def pool_orders(orders: DataFrame, max_riders: int = 3, max_wait_s: float = 5.0,
                chunk_s: int = DEFAULT_CHUNK_S,
                block_rows: int = 65_536) -> DataFrame:
    """(first_order_id, destination, pickup_time, rider_count, orders) per pickup."""
    wait_us = int(max_wait_s * 1_000_000)
    ahead_n = max_riders - 1
    rows = distinct_orders(orders).select(
        "destination", "id", "name", "seq", F.unix_micros("event_time").alias("us"),
        time_chunk("event_time", chunk_s).alias("_chunk"))
    rows = _with_following(rows, ahead_n)
    # orders are time-sorted, so the following ones inside the wait form a prefix: count it
    inside = [F.coalesce(F.col(f"_f{k}")["us"] < F.col("us") + wait_us, F.lit(False)) for k in range(1, max_riders)]
    step = F.lit(1) + sum(F.when(c, 1).otherwise(0) for c in inside) if inside else F.lit(1)
    flat = [F.col(f"_f{k}")[c].alias(f"_f{k}_{c}") for k in range(1, max_riders) for c in ("us", "seq", "id", "name")]
    blocked = rows.select("destination", "_chunk", F.floor((F.col("_rn") - 1) / block_rows).cast("long").alias("_sub"),
                          "_rn", "us", "seq", "id", "name", step.cast("int").alias("_step"), *flat)
    block = ["destination", "_chunk", "_sub"]
    flag_fields = [T.StructField(f"_o{e}", T.BooleanType()) for e in range(max_riders)]
    flagged = (blocked.repartition(*block).sortWithinPartitions(*block, "us", "seq")
               .mapInPandas(_block_openers(max_riders), T.StructType(blocked.schema.fields + flag_fields)))
    # the flagged rows feed both the block table and the final join; a reliable
    # checkpoint in the shared checkpoint folder keeps the scan from running twice
    checkpoint_root(orders.sparkSession)
    flagged = flagged.checkpoint(eager=True)
    # a block's exit state under entry e: how far its last opener's pickup reaches past the block
    at = F.col("_rn") - F.col("_sub") * block_rows
    moves = flagged.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"), *[
        F.max(F.when(F.col(f"_o{e}"), at + F.col("_step") - 1)).alias(f"_r{e}") for e in range(max_riders)])
    moves = moves.select(*block, *[
        F.when(F.col(f"_r{e}").isNull(), F.lit(e) - F.col("_n"))
         .otherwise(F.greatest(F.col(f"_r{e}") - F.col("_n"), F.lit(0))).cast("int").alias(f"_x{e}")
        for e in range(max_riders)])
    entry_schema = T.StructType([T.StructField("destination", T.StringType()),
                                 T.StructField("_chunk", T.LongType()), T.StructField("_sub", T.LongType()),
                                 T.StructField("_entry", T.IntegerType())])
    entries = (moves.repartition("destination").sortWithinPartitions(*block)
               .mapInPandas(_block_entries(max_riders), entry_schema))
    chosen = F.col("_o0")
    for e in range(1, max_riders):
        chosen = F.when(F.col("_entry") == e, F.col(f"_o{e}")).otherwise(chosen)
    openers = flagged.join(entries, ["destination", "_chunk", "_sub"]).filter(chosen)
    # an opener with step s is a pickup of itself and the next s - 1 orders
    members = F.slice(F.array(F.struct("us", "seq", "id", "name"), *[
        F.struct(*[F.col(f"_f{k}_{c}").alias(c) for c in ("us", "seq", "id", "name")])
        for k in range(1, max_riders)]), 1, F.col("_step"))
    pickups = openers.select("destination", F.col("us").alias("_t0_us"), members.alias("m"))
    pickup_us = F.when(F.size("m") == max_riders, F.element_at("m", -1)["us"]).otherwise(F.col("_t0_us") + wait_us)
    return pickups.select(
        F.col("m")[0]["id"].alias("first_order_id"), "destination",
        F.timestamp_micros(pickup_us).alias("pickup_time"),
        F.size("m").cast("int").alias("rider_count"),
        F.transform("m", lambda o: F.struct(o["id"].alias("id"), o["name"].alias("name"))).alias("orders"))


def pickup_messages(pickups: DataFrame) -> DataFrame:
    """Pickups as JSON messages {destination, orders: [{id, name}]}; a missing name is null."""
    return pickups.select(F.to_json(F.struct("destination", "orders"), {"ignoreNullFields": "false"}).alias("value"))
