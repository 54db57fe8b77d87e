"""Flood alerts while rainfall lines arrive, with Structured Streaming.

The state kept per station and day is the set of its heavy hours, so a line may come again, late, or in another file
without counting twice. There is no watermark: a day stays open for late lines for good, at the cost of one small state
per day with heavy rain. Every batch writes the alerts it changed into a folder of its own; an interrupted batch is run
again and writes the same folder. An alert only ever grows, so its largest figures are its latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrotidy.functions.numbers import to_number
from hydrotidy.functions.text import clean_station
from hydrotidy.functions.times import parse_day_first
from hydrotidy.sources.catalog import is_copy_or_lock, is_rainfall_name

HEAVY_MM, EXTREME_MM = 50.0, 100.0
# Readings above this are faulty gauges; they count as this much.
MOST_MM = 400.0
LINE_COLUMNS = ("file_name", "station", "acq_time", "reading")


def arriving_lines(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Station lines from Parquet files as they appear under ``path`` (a folder or a pattern)."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def heavy_rain(lines: DataFrame) -> DataFrame:
    """One row per station and day with heavy rain; works on tables and on streams alike.

    ``hours_50`` and ``hours_100`` are distinct times with a reading of at least so many mm, ``peak_mm`` is the largest
    one. Lines without a time or a number don't count; a null station is one station.
    """
    rain = lines.where(is_rainfall_name(F.col("file_name")) & ~is_copy_or_lock(F.col("file_name"))).select(
        clean_station(F.col("station")).alias("station"), parse_day_first(F.col("acq_time")).alias("time"), to_number(F.col("reading")).alias("mm")
    )
    heavy = rain.where((F.col("mm") >= HEAVY_MM) & F.col("time").isNotNull())
    days = heavy.groupBy("station", F.to_date("time").alias("day")).agg(
        F.collect_set("time").alias("heavy"), F.collect_set(F.when(F.col("mm") >= EXTREME_MM, F.col("time"))).alias("extreme"), F.max("mm").alias("peak")
    )
    return days.select(
        "station",
        "day",
        F.size("heavy").cast("long").alias("hours_50"),
        F.size("extreme").cast("long").alias("hours_100"),
        F.least("peak", F.lit(MOST_MM)).alias("peak_mm"),
    )


def watch_heavy_rain(lines: DataFrame, out: str, checkpoint: str, **trigger) -> None:
    """Write an alert for every station and day with heavy rain among the streamed ``lines`` to the folder ``out``.

    Goes on where an earlier run with the same ``checkpoint`` stopped. Without a ``trigger`` it takes what has arrived and
    returns; with ``processingTime="1 minute"`` it keeps watching.
    """

    def write(alerts: DataFrame, batch: int) -> None:
        alerts.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch}")

    # Watchers of the folder find a table before the first alert.
    write(heavy_rain(lines.sparkSession.createDataFrame([], lines.schema)), -1)
    writer = heavy_rain(lines).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The latest state of every alert in the folder."""
    batches = spark.read.parquet(out)
    return batches.groupBy("station", "day").agg(*(F.max(c).alias(c) for c in ("hours_50", "hours_100", "peak_mm")))
