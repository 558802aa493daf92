"""Calendar parts, periodic encodings and weather transforms as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(ts_or_date: Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(ts_or_date)


def is_weekend(ts_or_date: Column) -> Column:
    return (F.weekday(ts_or_date) >= 5).cast("int")


def calendar_columns(local: Column) -> dict[str, Column]:
    """Parts of a local wall-clock reading, Monday 0, ISO weeks."""
    hour = F.hour(local)
    minute = F.minute(local)
    return {
        "hour": hour,
        "minute": minute,
        "half_hour_slot": (hour * 2 + F.floor(minute / 30)).cast("int"),
        "day_of_week": day_of_week(local),
        "day_of_month": F.dayofmonth(local),
        "day_of_year": F.dayofyear(local),
        "week_of_year": F.weekofyear(local),
        "month": F.month(local),
        "quarter": F.quarter(local),
        "year": F.year(local),
        "is_weekend": is_weekend(local),
    }


def days_to_christmas(date: Column) -> Column:
    """Days to the next 25 December on or after `date`."""
    this_year = F.make_date(F.year(date), F.lit(12), F.lit(25))
    nxt = F.when(date <= this_year, this_year).otherwise(
        F.make_date(F.year(date) + 1, F.lit(12), F.lit(25)))
    return F.datediff(nxt, date)


def days_since_christmas(date: Column) -> Column:
    """Days since the last 25 December on or before `date`."""
    this_year = F.make_date(F.year(date), F.lit(12), F.lit(25))
    last = F.when(date >= this_year, this_year).otherwise(
        F.make_date(F.year(date) - 1, F.lit(12), F.lit(25)))
    return F.datediff(date, last)


# Periods of the calendar parts that are encoded as sine/cosine pairs.
CYCLICAL_PERIODS = {"hour": 24, "half_hour_slot": 48, "day_of_week": 7,
                    "day_of_year": 365, "month": 12}


def cyclical(x: Column, period: float) -> tuple[Column, Column]:
    angle = F.lit(2 * math.pi) * x / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def fourier_columns(t: Column, name: str, period: float, harmonics: int) -> dict[str, Column]:
    """`{name}_sin_j`, `{name}_cos_j` of 2*pi*j*t/period for j = 1..harmonics."""
    out = {}
    for j in range(1, harmonics + 1):
        angle = F.lit(2 * math.pi * j) * t / F.lit(float(period))
        out[f"{name}_sin_{j}"] = F.sin(angle)
        out[f"{name}_cos_{j}"] = F.cos(angle)
    return out


def degree_columns(t: Column, heating_base: float = 15.5,
                   cooling_base: float = 18.0) -> dict[str, Column]:
    """Heating and cooling degrees and the squared temperature; null stays null."""
    return {
        "heating_degree": F.when(t.isNotNull(), F.greatest(F.lit(heating_base) - t, F.lit(0.0))),
        "cooling_degree": F.when(t.isNotNull(), F.greatest(t - F.lit(cooling_base), F.lit(0.0))),
        "temperature_squared": t * t,
    }


def season(month: Column) -> Column:
    return (F.when(month.isin(12, 1, 2), "winter")
            .when(month.isin(3, 4, 5), "spring")
            .when(month.isin(6, 7, 8), "summer")
            .when(month.isin(9, 10, 11), "autumn"))


# Inclusive horizon ranges used to pool calibration residuals.
HORIZON_BUCKETS = [("1-12", 1, 12), ("13-48", 13, 48), ("49-96", 49, 96)]


def horizon_bucket(step: Column, buckets=HORIZON_BUCKETS) -> Column:
    expr = None
    for label, lo, hi in buckets:
        cond = step.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("other")
