"""The settlement clock: local dates and half-hour periods against UTC instants.

A local day runs from one local midnight to the next, so it holds 46, 48 or 50
half-hours. Only midnight is localised; periods then add elapsed seconds, which
keeps every conversion right across clock changes. Instants are `TIMESTAMP`
(UTC session), wall-clock readings `TIMESTAMP_NTZ`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.session import LOCAL_ZONE

STEP_SECONDS = 1800


def local_midnight(date: Column, zone: str = LOCAL_ZONE) -> Column:
    """The instant of 00:00 on `date` in `zone`."""
    return F.make_timestamp(F.year(date), F.month(date), F.dayofmonth(date),
                            F.lit(0), F.lit(0), F.lit(0), F.lit(zone))


def slot_of(ts: Column, step_seconds: int = STEP_SECONDS) -> Column:
    """Whole steps since the epoch; the integer time key of a regular grid."""
    return F.floor(F.unix_seconds(ts) / step_seconds).cast("long")


def slot_at(utc: str, step_seconds: int = STEP_SECONDS) -> int:
    """The slot of a UTC date or time given as text."""
    return int(datetime.fromisoformat(utc).replace(tzinfo=timezone.utc).timestamp()) // step_seconds


def instant_of_slot(slot: Column, step_seconds: int = STEP_SECONDS) -> Column:
    return F.timestamp_seconds(slot * step_seconds)


def settlement_to_utc(date: Column, period: Column, zone: str = LOCAL_ZONE,
                      step_seconds: int = STEP_SECONDS) -> Column:
    """Local midnight of `date` plus (period - 1) elapsed steps, as a UTC instant."""
    return F.timestamp_seconds(F.unix_seconds(local_midnight(date, zone))
                               + (period.cast("long") - 1) * step_seconds)


def wall_clock(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """The local wall-clock reading of a UTC instant (needs a UTC session)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def local_date(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    return F.to_date(wall_clock(ts, zone))


def period_of_instant(ts: Column, zone: str = LOCAL_ZONE,
                      step_seconds: int = STEP_SECONDS) -> Column:
    """round(elapsed seconds since the local midnight / step) + 1, half to even."""
    elapsed = F.unix_seconds(ts) - F.unix_seconds(local_midnight(local_date(ts, zone), zone))
    return (F.bround(elapsed / step_seconds) + 1).cast("int")


def expected_periods(date: Column, zone: str = LOCAL_ZONE,
                     step_seconds: int = STEP_SECONDS) -> Column:
    """Steps between this date's local midnight and the next: 46, 48 or 50."""
    return ((F.unix_seconds(local_midnight(F.date_add(date, 1), zone))
             - F.unix_seconds(local_midnight(date, zone))) / step_seconds).cast("int")


def naive_local(date: Column, period: Column, step_seconds: int = STEP_SECONDS) -> Column:
    """date 00:00 plus (period - 1) steps read as a wall clock, ignoring clock changes."""
    return (date.cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                 ((period - 1) * step_seconds).cast("decimal(18,6)")))


def wall_clock_exists(naive: Column, zone: str = LOCAL_ZONE) -> Column:
    """False for wall-clock readings that fall in a spring-forward gap."""
    there_and_back = F.convert_timezone(F.lit("UTC"), F.lit(zone),
                                        F.convert_timezone(F.lit(zone), F.lit("UTC"), naive))
    return there_and_back == naive
