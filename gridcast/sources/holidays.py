"""The bank-holiday feed as one calendar row per holiday date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Division keys of the feed, in the priority used for the holiday name.
ENGLAND_WALES = "england-and-wales"
SCOTLAND = "scotland"
NORTHERN_IRELAND = "northern-ireland"
DIVISIONS = [ENGLAND_WALES, SCOTLAND, NORTHERN_IRELAND]

# Share of Great Britain's demand in England and Wales, and in Scotland.
WEIGHT_ENGLAND_WALES = 0.916
WEIGHT_SCOTLAND = 0.084

CALENDAR_COLUMNS = ["date", "holiday_name", "is_england_wales_holiday", "is_scotland_holiday",
                    "is_northern_ireland_holiday", "is_any_uk_holiday", "gb_holiday_weight"]


def division_events(feed: DataFrame) -> DataFrame:
    """(division, date, title) with the title of the latest fetch listing the date;
    within one fetch the last listed event wins."""
    per_division = feed.select("fetch_id", "fetched_at",
                               F.explode("payload").alias("division", "body"))
    events = per_division.select(
        "fetch_id", "fetched_at", "division",
        F.posexplode(F.col("body.events")).alias("pos", "event"))
    events = (events.withColumn("date", F.try_to_date(F.col("event.date"), "yyyy-MM-dd"))
              .filter(F.col("date").isNotNull() & F.col("division").isin(DIVISIONS)))
    order = F.struct("fetched_at", "fetch_id", "pos")
    return events.groupBy("division", "date").agg(F.max_by(F.col("event.title"), order).alias("title"))


def holiday_calendar(feed: DataFrame) -> DataFrame:
    ev = division_events(feed)

    def flag(div):
        return F.max((F.col("division") == div).cast("int")).alias(div)

    def title(div):
        return F.max(F.when(F.col("division") == div, F.col("title"))).alias(div + "_title")

    cal = ev.groupBy("date").agg(*[flag(d) for d in DIVISIONS], *[title(d) for d in DIVISIONS])
    ew, sc, ni = (F.col(d) for d in DIVISIONS)
    return cal.select(
        "date",
        F.coalesce(*[F.col(d + "_title") for d in DIVISIONS]).alias("holiday_name"),
        ew.alias("is_england_wales_holiday"),
        sc.alias("is_scotland_holiday"),
        ni.alias("is_northern_ireland_holiday"),
        F.greatest(ew, sc, ni).alias("is_any_uk_holiday"),
        F.round(F.lit(WEIGHT_ENGLAND_WALES) * ew + F.lit(WEIGHT_SCOTLAND) * sc, 4)
        .alias("gb_holiday_weight"))
