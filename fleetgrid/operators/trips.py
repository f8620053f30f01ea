"""Trip keys and the final-stop lookup against the trip dimension.

The trip dimension is a fixed lookup table: it does not grow with telemetry.
It is broadcast only after its row count is checked; beyond the limit the join
falls back to a regular shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from fleetgrid.functions.columns import HELSINKI, trip_key_columns
from fleetgrid.functions.geocell import DEFAULT_RESOLUTION, geocell
from fleetgrid.operators.ordering import dealt, join_one

TRIP_KEY = ["route_id", "direction", "operating_day", "departure_seconds"]
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension whose row count is proven below `max_rows`."""
    return F.broadcast(df) if df.count() <= max_rows else df


def with_trip_key(df: DataFrame, at: Column | str, zone: str = HELSINKI) -> DataFrame:
    cols = trip_key_columns(at, zone)
    return df.withColumns(cols)


def final_stops(trips: DataFrame) -> DataFrame:
    """Trip key and last stop (final_lat, final_lon) of every trip with stops."""
    last = F.try_element_at(F.col("stops"), F.lit(-1))
    return (trips.filter(F.size("stops") > 0)
            .select(*TRIP_KEY, last["lat"].alias("final_lat"), last["lon"].alias("final_lon"))
            .dropDuplicates(TRIP_KEY))


def final_stop_cells(trips: DataFrame, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    stops = final_stops(trips)
    return broadcast_if_small(stops.select(*TRIP_KEY, geocell("final_lat", "final_lon", resolution).alias("geocell")))


def positions_with_final_stop(positions: DataFrame, trips: DataFrame, zone: str = HELSINKI) -> DataFrame:
    """Each distinct position with its trip key (at its own time) and final stop."""
    keyed = with_trip_key(positions.dropDuplicates(["seq"]), "event_time", zone).select("seq", *TRIP_KEY)
    return keyed.join(broadcast_if_small(final_stops(trips)), on=TRIP_KEY, how="inner") \
        .select("seq", *TRIP_KEY, "final_lat", "final_lon")


def trip_keys(positions: DataFrame, zone: str = HELSINKI) -> DataFrame:
    return with_trip_key(positions.dropDuplicates(["seq"]), "event_time", zone).select("seq", *TRIP_KEY)


def trip_lookup_coverage(positions: DataFrame, trips: DataFrame, zone: str = HELSINKI) -> DataFrame:
    """How many distinct trip keys (and positions) the trip table resolves."""
    keyed = trip_keys(positions, zone)
    resolvable = broadcast_if_small(final_stops(trips).select(*TRIP_KEY).withColumn("_hit", F.lit(True)))
    tagged = keyed.join(resolvable, on=TRIP_KEY, how="left") \
        .withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(False)))
    per_key = tagged.groupBy(*TRIP_KEY).agg(F.first("_hit").alias("_hit"), F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count(F.lit(1)).alias("trip_keys"),
        F.count_if(F.col("_hit")).alias("resolved_keys"),
        F.count_if(~F.col("_hit")).alias("unresolved_keys"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("long").alias("resolved_positions"),
        F.coalesce(F.sum(F.when(~F.col("_hit"), F.col("_n"))), F.lit(0)).cast("long").alias("unresolved_positions"),
    )


def cache_lookups(positions: DataFrame, trips: DataFrame, ttl_minutes: int = 20, zone: str = HELSINKI) -> DataFrame:
    """(trip key, first_use, last_use, uses, resolved, final_lat, final_lon) per cache entry life.

    An entry lives while its key is used at least every `ttl_minutes`; the first
    use of each life is a lookup (a miss when the trip is unknown), the other
    uses are cache hits.
    """
    count = positions.count()
    keyed = with_trip_key(dealt(positions, count, "seq").dropDuplicates(["seq"]), "event_time", zone).select(*TRIP_KEY, "event_time")
    lives = (dealt(keyed, count, *TRIP_KEY).groupBy(*TRIP_KEY, F.session_window("event_time", f"{ttl_minutes} minutes").alias("life"))
             .agg(F.min("event_time").alias("first_use"), F.max("event_time").alias("last_use"),
                  F.count(F.lit(1)).alias("uses")))
    resolved = lives.join(broadcast_if_small(final_stops(trips)), on=TRIP_KEY, how="left")
    return resolved.select(*TRIP_KEY, "first_use", "last_use", "uses",
                           (F.col("uses") - 1).alias("cache_hits"),
                           F.col("final_lat").isNotNull().alias("resolved"), "final_lat", "final_lon")


Resolver = Callable[[DataFrame], DataFrame]


def table_resolver(trips: DataFrame) -> Resolver:
    """Answers trip keys from a trip table: (trip key, found, final_lat, final_lon)."""
    stops = broadcast_if_small(final_stops(trips).withColumn("_hit", F.lit(True)))
    return lambda keys: keys.join(stops, TRIP_KEY, "left").select(
        *TRIP_KEY, F.col("_hit").isNotNull().alias("found"), "final_lat", "final_lon")


def service_resolver(lookup: Callable[..., tuple[float, float] | None], connections: int = 64) -> Resolver:
    """Answers trip keys by calling a service, in at most `connections` tasks at a time.

    `lookup(route_id, direction, operating_day, departure_seconds)` gives the final stop's
    latitude and longitude, or None if there is no such trip. An OSError, such as a timeout,
    leaves the key unanswered.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = []
            for key in batch.itertuples(index=False, name=None):
                try:
                    stop = lookup(*key)
                except OSError:
                    continue
                answers.append((*key, stop is not None, *(stop or (None, None))))
            yield pd.DataFrame(answers, columns=[*TRIP_KEY, "found", "final_lat", "final_lon"])

    def resolve(keys: DataFrame) -> DataFrame:
        answer = [StructField("found", BooleanType()), StructField("final_lat", DoubleType()), StructField("final_lon", DoubleType())]
        return keys.repartition(connections, *TRIP_KEY).mapInPandas(ask, StructType([*keys.schema, *answer]))
    return resolve


def refresh_trips(positions: DataFrame, known: DataFrame | None, resolver: Resolver, ttl_minutes: int = 20,
                  zone: str = HELSINKI) -> DataFrame:
    """The trip dimension after these positions: only keys that `known`, its last state, lacks are resolved.

    Returns (trip key, found, final_lat, final_lon, last_use, uses, looked_up), where uses and
    looked_up are those of this refresh. `found` is false for a trip that does not exist, which
    is remembered, and null where the resolver gave no answer; such a key is asked again at its
    next use. An entry expires `ttl_minutes` after its last use. Positions without a complete
    trip key are left out. Write the result before reading it twice: each reading asks the resolver.
    """
    ttl = F.make_dt_interval(mins=F.lit(ttl_minutes))
    used = (with_trip_key(positions.dropDuplicates(["seq"]), "event_time", zone).dropna(subset=TRIP_KEY)
            .groupBy(*TRIP_KEY).agg(F.min("event_time").alias("first_use"), F.max("event_time").alias("last_use"),
                                    F.count(F.lit(1)).alias("uses")))
    columns = [*TRIP_KEY, "found", "final_lat", "final_lon", "last_use", "uses", "looked_up"]
    if known is None:
        hits, unseen = None, used
    else:
        remembered = known.filter(F.col("found").isNotNull()).select(*TRIP_KEY, "found", "final_lat", "final_lon", F.col("last_use").alias("before"))
        alive = used.join(remembered, TRIP_KEY).filter(F.col("before") >= F.col("first_use") - ttl)
        hits = alive.withColumns({"last_use": F.greatest("last_use", "before"), "looked_up": F.lit(False)}).select(columns)
        idle = (join_one(remembered.join(used, TRIP_KEY, "left_anti"), used.agg(F.max("last_use").alias("now")))
                .filter(F.col("now").isNull() | (F.col("before") >= F.col("now") - ttl))
                .withColumns({"last_use": F.col("before"), "uses": F.lit(0).cast("long"), "looked_up": F.lit(False)}))
        hits = hits.unionByName(idle.select(columns))
        unseen = used.join(alive, TRIP_KEY, "left_anti")
    asked = unseen.join(resolver(unseen.select(*TRIP_KEY)), TRIP_KEY, "left").withColumn("looked_up", F.lit(True)).select(columns)
    return asked if hits is None else hits.unionByName(asked)
