"""National reading jobs: one table of readings, and outages, peaks, trends and overlaps found in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotidy.jobs.outputs import CHANGED_SINCE, scratch_folder
from hydrotidy.plans import forecast, readings, summaries
from hydrotidy.session import cut_lineage
from hydrotidy.sinks.growing import read_grown
from hydrotidy.sources.tables import Tables
from hydrotidy.streaming.incremental import changed_files


def national_readings(spark: SparkSession, root: str) -> DataFrame:
    """The national table of readings, grown in two runs: first the older files, then what came since."""
    t = Tables(spark, root)
    folder = scratch_folder(spark, "national-readings")
    older = t.feed_files.join(changed_files(t.feed_files, CHANGED_SINCE), "file_name", "left_anti")
    for catalog in (older, t.feed_files):
        readings.grow_national_readings(catalog, t.feed_rows, folder)
    return read_grown(spark, folder)


def station_outages(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a station delivered no readings."""
    t = Tables(spark, root)
    return readings.station_outages(t.feed_files, t.feed_rows)


def peak_rain_by_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each station's heaviest rain of every year over 1 to 72 hours."""
    t = Tables(spark, root)
    return readings.peak_rain_by_duration(readings.national_readings(t.feed_files, t.feed_rows))


def groundwater_trend(spark: SparkSession, root: str) -> DataFrame:
    """The long-term trend of every groundwater station."""
    t = Tables(spark, root)
    return readings.groundwater_trend(t.feed_files, readings.national_readings(t.feed_files, t.feed_rows))


def find_overlapping_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of station files that deliver the same readings."""
    t = Tables(spark, root)
    return readings.find_overlapping_files(t.feed_files, t.feed_rows)


def drying_water_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Water bodies that were dry when last surveyed."""
    t = Tables(spark, root)
    return summaries.drying_water_bodies(t.feed_files, t.gis_features)


def forecast_river_level(spark: SparkSession, root: str) -> DataFrame:
    """Learn to forecast river levels, save the model, and forecast each gauge's latest days with it."""
    t = Tables(spark, root)
    cases = cut_lineage(forecast.level_cases(t.feed_files, readings.national_readings(t.feed_files, t.feed_rows)))
    latest = cases.where("held_out")
    if latest.isEmpty():
        return latest.select("station", "day", F.col("level").alias("actual"), "last_level", F.col("level").alias("forecast"))
    folder = scratch_folder(spark, "level-model")
    forecast.train_level_model(cases, folder)
    return forecast.forecast_levels(latest, folder)
