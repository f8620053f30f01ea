"""Ride pooling while orders come in: up to three riders to one destination, or five seconds' wait."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetgrid.streaming.keyed import Chain, added_up, all_changes, run_keyed

FOUND = "destination string, us long, ids array<string>, names array<string>, change int"
PICKUP = "destination string, pickup_time timestamp, ids array<string>, names array<string>, change int"
NOT_SEEN = -(1 << 62)


class OrderPool(StatefulProcessor):
    """Pools the orders of a destination. Its state holds the orders whose pickup a coming order can still change."""

    def __init__(self, max_riders: int = 3, wait_us: int = 5_000_000, delay_us: int = 1_000_000):
        self.max_riders, self.wait_us, self.delay_us = max_riders, wait_us, delay_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(
            "waiting", "settled long, orders array<struct<us:long,seq:long,id:string,name:string>>, "
                       "reported array<struct<us:long,ids:array<string>,names:array<string>>>")

    def pickups(self, orders: list[tuple], settled: int) -> tuple[set[tuple], set[tuple], int]:
        """Pickups that are final, those that an order not older than `settled` may change, and the first order to keep."""
        final, open_, keep, at = set(), set(), None, 0
        while at < len(orders):
            deadline = orders[at][0] + self.wait_us
            riders = [order for order in orders[at:at + self.max_riders] if order[0] < deadline]
            full = len(riders) == self.max_riders
            closes = riders[-1][0] if full else deadline
            if keep is None and closes >= settled + (0 if full else 1):
                keep = at
            (final if keep is None else open_).add((closes, tuple(o[2] for o in riders), tuple(o[3] for o in riders)))
            at += len(riders)
        return final, open_, len(orders) if keep is None else keep

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        settled, waiting, reported = self.state.get() if self.state.exists() else (NOT_SEEN, [], [])
        orders = [tuple(order) for order in waiting]
        for batch in rows:
            seen = batch["seen_us"].fillna(NOT_SEEN).astype("int64")
            settled = max(settled, int(max(seen.max(), batch["us"].max())) - self.delay_us)
            names = batch["name"].astype(object).where(batch["name"].notna(), None)
            on_time = batch.assign(name=names)[batch["us"] >= seen - self.delay_us]
            orders += on_time[["us", "seq", "id", "name"]].itertuples(index=False, name=None)
        first = {}
        for order in sorted(orders, key=lambda order: order[1]):
            first.setdefault(order[2], order)  # an order sent again counts once
        ordered = sorted(first.values(), key=lambda order: order[:2])
        final, open_, keep = self.pickups(ordered, settled)
        before = {(us, tuple(ids), tuple(names)) for us, ids, names in reported}
        now = final | open_
        self.state.update((settled, ordered[keep:], [(us, list(ids), list(names)) for us, ids, names in open_]))
        changes = [(key[0], us, list(ids), list(names), change) for found, change in ((now - before, 1), (before - now, -1))
                   for us, ids, names in found]
        yield pd.DataFrame(changes, columns=["destination", "us", "ids", "names", "change"])

    def close(self) -> None:
        pass


def start_ride_pooling(spark: SparkSession, orders: DataFrame, folder: str, every_s: int | None = None) -> Chain:
    def narrow(rows: DataFrame) -> DataFrame:
        return rows.filter("destination is not null").select(
            "destination", F.unix_micros("event_time").alias("us"), "seq", "id", "name", F.unix_micros("_seen").alias("seen_us"))

    def timed(changes: DataFrame) -> DataFrame:
        return changes.select("destination", F.timestamp_micros("us").alias("pickup_time"), "ids", "names", "change")

    return run_keyed(spark, orders, folder, {"destination": F.col("destination")}, narrow, OrderPool(), FOUND, timed, every_s)


def pickup_results(spark: SparkSession, folder: str) -> DataFrame:
    """first_order_id, destination, pickup_time, rider_count and orders of every pickup."""
    return added_up(all_changes(spark, folder, PICKUP)).select(
        F.col("ids")[0].alias("first_order_id"), "destination", "pickup_time", F.size("ids").alias("rider_count"),
        F.zip_with("ids", "names", lambda rider, name: F.struct(rider.alias("id"), name.alias("name"))).alias("orders"))
