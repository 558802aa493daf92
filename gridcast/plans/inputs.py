"""The derived tables every job starts from, built lazily from one folder of landed tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.grid import processed_series, regional_weather, upsample_half_hourly
from gridcast.operators.live import live_series
from gridcast.session import layer, layer_folder, prepare_session, read_table, source_state, written_layer
from gridcast.sources.holidays import holiday_calendar
from gridcast.sources.readings import ingest_readings, parsed_readings
from gridcast.sources.weather import station_hours


LANDED = ["feeders", "demand_readings", "weather_payloads", "holiday_feed", "issued_forecasts",
          "live_readings", "weather_forecasts"]

# Fitted models of this process, by (application, folder).
_MODELS: dict[tuple[str, str], dict] = {}


class Inputs:
    """Lazy plans over the raw tables in `folder`: nothing runs until an action."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare_session(spark)
        self.folder = folder
        # Derived tables belong to one state of the landed files: new files, new tables.
        self.scope = f"{folder}|{source_state(spark, folder, LANDED)}"
        self.models = _MODELS.setdefault((spark.sparkContext.applicationId, self.scope), {})

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def layer_folder(self) -> str:
        """Where this run writes derived tables and fitted models."""
        return layer_folder(self.spark, self.scope)

    def layer(self, name: str, build) -> DataFrame:
        """A derived table written once per run to the shared folder and read back."""
        return layer(self.spark, self.scope, name, build)

    @cached_property
    def feeders(self) -> DataFrame:
        return self.raw("feeders")

    @cached_property
    def parsed(self) -> DataFrame:
        return parsed_readings(self.raw("demand_readings"))

    @cached_property
    def clean(self) -> DataFrame:
        """The clean settlement table, written partitioned by settlement year (kept as the
        `year` column, for partition pruning) with its quarantine beside it; the ingest's
        row counts are kept in `ingest_report`."""
        def write(path):
            self.models["ingest_report"] = ingest_readings(self.raw("demand_readings"), path,
                                                           f"{path}_quarantine", mode="overwrite")
        return written_layer(self.spark, self.scope, "clean", write)

    @property
    def ingest_report(self) -> dict:
        self.clean
        return self.models.get("ingest_report", {})

    @cached_property
    def station_weather(self) -> DataFrame:
        return self.layer("station_weather", lambda: station_hours(self.raw("weather_payloads")))

    @cached_property
    def zone_weather_hourly(self) -> DataFrame:
        return self.layer("zone_weather_hourly", lambda: regional_weather(self.station_weather, self.feeders))

    @cached_property
    def zone_weather(self) -> DataFrame:
        return self.layer("zone_weather", lambda: upsample_half_hourly(self.zone_weather_hourly))

    @cached_property
    def calendar(self) -> DataFrame:
        return self.layer("calendar", lambda: holiday_calendar(self.raw("holiday_feed")))

    @cached_property
    def live(self) -> DataFrame:
        """The settled series, continued by live telemetry."""
        return self.layer("live", lambda: live_series(self.processed, self.raw("live_readings")))

    @cached_property
    def processed(self) -> DataFrame:
        """The processed table, written partitioned by UTC year and overwritten per run."""
        def write(path):
            p = processed_series(self.clean, self.zone_weather, self.calendar, self.feeders)
            (p.withColumn("year", F.year("timestamp_utc"))
             .write.mode("overwrite").partitionBy("year").parquet(path))
        return written_layer(self.spark, self.scope, "processed", write).drop("year")
