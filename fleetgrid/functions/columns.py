"""Derived columns on typed telemetry: vehicle ids, delays and trip keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HELSINKI = "Europe/Helsinki"


def vehicle_id(operator: Column | str = "vehicle.operator", number: Column | str = "vehicle.number") -> Column:
    """Operator in the high 32 bits, the unsigned vehicle number in the low 32."""
    op = F.col(operator) if isinstance(operator, str) else operator
    num = F.col(number) if isinstance(number, str) else number
    return F.shiftleft(op.cast("long"), 32).bitwiseOR(num.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def delay_minutes(event_time: Column | str = "event_time",
                  scheduled: Column | str = "scheduled_arrival") -> Column:
    """Event time floored to the minute minus the schedule, in whole minutes toward zero."""
    ts = F.col(event_time) if isinstance(event_time, str) else event_time
    sched = F.col(scheduled) if isinstance(scheduled, str) else scheduled
    diff_ms = F.unix_millis(F.date_trunc("minute", ts)) - F.unix_millis(sched)
    # integer division that truncates toward zero
    return F.when(diff_ms >= 0, F.floor(diff_ms / 60000)).otherwise(-F.floor(-diff_ms / 60000)).cast("long")


def departure_seconds(departure_time: Column | str = "route.departure_time") -> Column:
    """Seconds after local midnight of an "HH:MM" departure; null when not HH:MM."""
    dep = F.col(departure_time) if isinstance(departure_time, str) else departure_time
    ok = dep.rlike(r"^[0-9]{1,2}:[0-9]{2}$")
    parts = F.split(dep, ":")
    hh = F.try_element_at(parts, F.lit(1)).try_cast("int")
    mm = F.try_element_at(parts, F.lit(2)).try_cast("int")
    return F.when(ok, hh * 3600 + mm * 60)


def trip_key_columns(at: Column | str, zone: str = HELSINKI,
                     route: str = "route") -> dict[str, Column]:
    """Trip key (route_id, direction, operating_day, departure_seconds) at instant `at`.

    The departure time is local clock time of the operating day; a trip that
    runs past local midnight keeps the previous operating day, so 86,400 s are
    added when the local date at `at` differs from the operating day and the
    departure is earlier than the local time of day.
    """
    at = F.col(at) if isinstance(at, str) else at
    local = F.from_utc_timestamp(at, zone)
    local_second = (F.unix_micros(local) - F.unix_micros(F.date_trunc("day", local))) / 1e6
    day = F.try_to_date(F.col(f"{route}.operating_day"), "yyyy-MM-dd")
    dep = departure_seconds(f"{route}.departure_time")
    rollover = (F.to_date(local) != day) & (dep < local_second)
    return {
        "route_id": F.col(f"{route}.id"),
        "direction": F.when(F.col(f"{route}.direction"), 1).otherwise(0),
        "operating_day": day,
        "departure_seconds": F.when(rollover, dep + 86400).otherwise(dep),
    }
