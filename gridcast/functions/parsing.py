"""Strict parsing of the text columns that landed files carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation. Anything else (NaN, #N/A, '-', 'null',
# '5d', 'inf', empty) is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_MON_YEAR_PATTERN = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"

# English month abbreviations, in calendar order; their 1-based position is the month.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def number_or_null(text: Column) -> Column:
    """Trimmed text as a double, or null when it is not a plain number."""
    s = F.trim(text)
    return F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def settlement_date(text: Column) -> Column:
    """`YYYY-MM-DD` or `DD-MON-YYYY` (month in any case) as a date; null otherwise."""
    s = F.trim(text)
    iso = F.when(s.rlike(ISO_DATE_PATTERN), s.try_cast("date"))
    day = F.regexp_extract(s, DAY_MON_YEAR_PATTERN, 1)
    mon = F.regexp_extract(s, DAY_MON_YEAR_PATTERN, 2)
    year = F.regexp_extract(s, DAY_MON_YEAR_PATTERN, 3)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.upper(mon))
    rebuilt = F.concat_ws("-", year, F.lpad(month_no.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    dmy = F.when(s.rlike(DAY_MON_YEAR_PATTERN) & (month_no > 0),
                 rebuilt.try_cast("date"))
    return F.coalesce(iso, dmy)


def settlement_period(text: Column, max_period: int = 50) -> Column:
    """A whole number 1..max_period written as text ('7', ' 7', '7.0'); null otherwise."""
    v = number_or_null(text)
    return F.when((v == F.floor(v)) & (v >= 1) & (v <= max_period), v.cast("int"))
