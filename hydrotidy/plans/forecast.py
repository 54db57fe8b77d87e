"""Forecasts of the next day's level at river gauges, learned from past levels and rain."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotidy.sources.catalog import station_feed_headers
from hydrotidy.sources.headers import detect_metric

# What may move the level away from the day before's, all in metres but the rain.
INPUTS = ("to_usual", "to_week", "rose", "rain_mm")
TEST_SHARE = 5


def _daily(readings: DataFrame, measures: DataFrame, metric: str, total) -> DataFrame:
    of_metric = measures.where(F.col("metric") == metric).select("measure").distinct()
    return readings.join(of_metric, "measure", "left_semi").groupBy("station", F.to_date("acquisition_time").alias("day")).agg(total("value").alias("value"))


def level_cases(feed_files: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per station and day with a level on that day and the day before, and what was known before that day.

    ``held_out`` marks the latest fifth of each station's cases. ``to_usual`` is the way from the last level to the
    station's mean over its other cases that aren't held out, so no case and no held-out level takes part in its own input.
    """
    measures = detect_metric(station_feed_headers(feed_files)).withColumnRenamed("measure_column", "measure")
    levels = _daily(readings, measures, "Water_Level_m", F.avg).withColumnRenamed("value", "level").withColumn("number", F.unix_date("day"))
    before = Window.partitionBy("station").orderBy("number")
    last, earlier = (F.max("level").over(before.rangeBetween(-n, -n)) for n in (1, 2))
    cases = levels.withColumns({"last_level": last, "earlier": earlier, "week": F.avg("level").over(before.rangeBetween(-7, -1))})
    cases = cases.where("last_level is not null")

    station = Window.partitionBy("station")
    cases = cases.withColumn("held_out", F.row_number().over(station.orderBy(F.desc("day"))) <= F.floor(F.count("*").over(station) / TEST_SHARE))
    known = F.when(~F.col("held_out"), F.col("level"))
    cases = cases.withColumns({"total": F.sum(known).over(station), "n": F.count(known).over(station)})
    others = F.when(F.col("held_out"), F.col("total") / F.col("n")).when(F.col("n") > 1, (F.col("total") - F.col("level")) / (F.col("n") - 1))

    rain = _daily(readings, measures, "Hourly_Rainfall_mm", F.sum).select("station", F.date_add("day", 1).alias("day"), F.col("value").alias("rain_mm"))
    return cases.join(rain, ["station", "day"], "left").select(
        "station",
        "day",
        "level",
        "last_level",
        "held_out",
        F.coalesce(others - F.col("last_level"), F.lit(0.0)).alias("to_usual"),
        (F.col("week") - F.col("last_level")).alias("to_week"),
        F.coalesce(F.col("last_level") - F.col("earlier"), F.lit(0.0)).alias("rose"),
        F.coalesce("rain_mm", F.lit(0.0)).alias("rain_mm"),
    )


def train_level_model(cases: DataFrame, folder: str) -> None:
    """Fit one linear model of the daily change to all cases that aren't held out, and save it in the new ``folder``."""
    learned = cases.where("not held_out").withColumn("change", F.col("level") - F.col("last_level"))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(INPUTS), outputCol="inputs"), LinearRegression(featuresCol="inputs", labelCol="change")])
    model.fit(learned).save(folder)


def forecast_levels(cases: DataFrame, folder: str) -> DataFrame:
    """Forecast every case with the model saved in ``folder``, from what was known before its day."""
    changes = PipelineModel.load(folder).transform(cases)
    return changes.select("station", "day", F.col("level").alias("actual"), "last_level", (F.col("last_level") + F.col("prediction")).alias("forecast"))
