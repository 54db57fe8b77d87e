"""National readings: each station, measure and time once over all station files, and what follows from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotidy.functions.numbers import clip, round_half_even, to_number
from hydrotidy.functions.text import clean_station
from hydrotidy.functions.times import parse_day_first
from hydrotidy.plans.telemetry import RAIN_METRIC, master_plan
from hydrotidy.session import cut_lineage
from hydrotidy.sinks.growing import grow
from hydrotidy.sources.catalog import station_feed_headers
from hydrotidy.sources.headers import detect_metric

KEY = ["station", "measure", "acquisition_time"]
SERIES = ["station", "measure"]


def timed_lines(files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Lines of ``files`` (``file_name, measure, metric``) with a station and a time; ``value`` is null without a number."""
    lines = feed_rows.join(files, "file_name").select(
        clean_station(F.col("station")).alias("station"),
        "measure",
        "metric",
        parse_day_first(F.col("acq_time")).alias("acquisition_time"),
        to_number(F.col("reading")).alias("value"),
        "file_name",
        "line_no",
    )
    return lines.where("station != '' and acquisition_time is not null")


def cleaned_lines(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Timed lines of every file that the master cleaner accepts; rainfall is clipped to what a gauge can measure."""
    files = master_plan(feed_files).where("status = 'cleaned'").select("file_name", F.col("measure_column").alias("measure"), "metric")
    rain = F.col("metric") == RAIN_METRIC
    return timed_lines(files, feed_rows).withColumn("value", F.when(rain, clip(F.col("value"))).otherwise(F.col("value")))


def numbers_by_file(lines: DataFrame) -> DataFrame:
    """Every number that a file gives for a station, measure and time, with the first line that gives it.

    Lines are dealt out by ``KEY`` once, which also serves ``first_numbers``.
    """
    return lines.where("value is not null").repartition(*KEY).groupBy(*KEY, "file_name", "value").agg(F.min("line_no").alias("line_no"))


def first_numbers(numbers: DataFrame) -> DataFrame:
    """One reading per station, measure and time: the first number by file name and line.

    ``files`` and ``numbers`` count the files and the distinct numbers, so more than one number is a conflict.
    """
    in_order = Window.partitionBy(*KEY).orderBy("file_name", "line_no", "value")
    all_of_key = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    distinct = lambda c: F.size(F.collect_set(c).over(all_of_key)).cast("long")
    placed = numbers.withColumns({"files": distinct("file_name"), "numbers": distinct("value"), "place": F.row_number().over(in_order)})
    return placed.where("place = 1").select(*KEY, "value", "file_name", "line_no", "files", "numbers")


def national_readings(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """All readings of all cleaned files, each station, measure and time once. Nothing is filled or rounded."""
    return first_numbers(numbers_by_file(cleaned_lines(feed_files, feed_rows)))


def grow_national_readings(feed_files: DataFrame, feed_rows: DataFrame, out: str) -> None:
    """Bring the national readings in the folder ``out`` up to date with the catalog ``feed_files``.

    Only files that are new or changed are read, and only the months that they or their former versions touch are written
    again. Files that left the catalog leave the table too. Read it with ``hydrotidy.sinks.growing.read_grown``.
    """

    month = F.trunc(F.to_date("acquisition_time"), "month").cast("string")
    grow(out, feed_files, ["size_bytes", "modified_at"], lambda files: numbers_by_file(cleaned_lines(files, feed_rows)), first_numbers, month)


def station_outages(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Unbroken runs of days without a reading, between two days with one, per station and measure.

    ``empty_times`` counts the times at which the station sent lines without a number; 0 means that nothing arrived.
    Lines are counted by day before the days of a station meet, so a station has at most one row a day in a window.
    """
    times = cleaned_lines(feed_files, feed_rows).repartition(*KEY).groupBy(*KEY).agg(F.max(F.col("value").isNotNull()).alias("read"))
    days = times.groupBy(*SERIES, F.to_date("acquisition_time").alias("day")).agg(F.max("read").alias("read"), F.count("*").alias("n"))
    so_far = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    since = days.withColumn("last_read", F.max(F.when(F.col("read"), F.col("day"))).over(so_far)).where("last_read is not null")
    runs = since.groupBy(*SERIES, "last_read").agg(F.sum(F.when(F.col("read"), 0).otherwise(F.col("n"))).alias("empty_times"))
    runs = runs.withColumn("next_read", F.lead("last_read").over(Window.partitionBy(*SERIES).orderBy("last_read")))
    days_off = F.date_diff("next_read", "last_read") - 1
    return runs.where(days_off > 0).select(
        *SERIES,
        F.date_add("last_read", 1).alias("from_day"),
        F.date_sub("next_read", 1).alias("to_day"),
        days_off.cast("long").alias("days"),
        "empty_times",
    )


def peak_rain_by_duration(readings: DataFrame, hours: tuple[int, ...] = (1, 3, 6, 24, 72)) -> DataFrame:
    """Each station's heaviest rain of every year over so many ``hours``, from hourly national readings.

    A window ends at a reading and belongs to the year of its end. Every year is a group of its own that also takes the
    last hours of the year before, so a long series spreads over its years.
    """
    measure = F.lower("measure")
    # Times are whole seconds without a time zone.
    time = F.col("acquisition_time")
    second = F.unix_date(F.to_date(time)).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    rain = readings.where(measure.contains("rainfall") & measure.contains("hourly")).select(*KEY, "value")
    ends = F.year("acquisition_time")
    reach = F.year(F.col("acquisition_time") + F.make_interval(hours=F.lit(max(hours))))
    by_year = rain.withColumns({"ends": ends, "second": second, "year": F.explode(F.sequence(ends, reach))})
    series = Window.partitionBy(*SERIES, "year").orderBy("second")
    windows = []
    for h in hours:
        span = series.rangeBetween(1 - h * 3600, 0)
        windows.append(F.struct(F.lit(h).alias("hours"), round_half_even(F.sum("value").over(span), 3).alias("mm"), F.count("value").over(span).alias("readings")))
    sums = by_year.withColumn("windows", F.array(*windows)).where("ends = year").select(*SERIES, "year", "acquisition_time", F.inline("windows"))
    # The largest sum, then the earliest end.
    peaks = sums.groupBy(*SERIES, "year", "hours").agg(F.min(F.struct(-F.col("mm"), "acquisition_time", "mm", "readings")).alias("peak"))
    return peaks.select(*SERIES, "year", "hours", F.col("peak.mm").alias("peak_mm"), F.col("peak.acquisition_time").alias("ends_at"), "peak.readings")


def groundwater_trend(feed_files: DataFrame, readings: DataFrame) -> DataFrame:
    """The yearly change of every groundwater station's level: the median slope over all pairs of its months.

    A month's level is the median of its readings. A station's months are one short array, as long as the calendar allows,
    and the pairs are compared inside it.
    """
    measures = detect_metric(station_feed_headers(feed_files)).where("metric = 'Groundwater_Level_m'")
    ground = readings.join(measures.select(F.col("measure_column").alias("measure")).distinct(), "measure", "left_semi")
    months = ground.groupBy(*SERIES, F.trunc(F.to_date("acquisition_time"), "month").alias("month")).agg(F.median("value").alias("level"))
    number = (F.year("month") * 12 + F.month("month")).alias("number")
    series = months.groupBy(*SERIES).agg(
        F.count("*").alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.array_sort(F.collect_list(F.struct(number, "level"))).alias("levels"),
    )
    later_than = lambda a: F.filter("levels", lambda b: b["number"] > a["number"])
    slope = lambda a, b: (b["level"] - a["level"]) / (b["number"] - a["number"]) * 12
    slopes = F.array_sort(F.flatten(F.transform("levels", lambda a: F.transform(later_than(a), lambda b: slope(a, b)))))
    found = series.where("months > 1").withColumn("slopes", slopes)
    n = F.size("slopes")
    middle = (F.get("slopes", F.floor((n - 1) / 2).cast("int")) + F.get("slopes", F.floor(n / 2).cast("int"))) / 2
    return found.select(
        *SERIES,
        "months",
        "first_month",
        "last_month",
        middle.alias("trend_per_year"),
        F.size(F.filter("slopes", lambda s: s > 0)).cast("long").alias("rises"),
        F.size(F.filter("slopes", lambda s: s < 0)).cast("long").alias("falls"),
    )


def find_overlapping_files(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Pairs of station files that share readings, how many they share and on how many they agree.

    Downloaded copies and small files count too. Readings that the same files share, with the same files agreeing, are
    counted together before any pair is made: the pairs grow with the ways in which files overlap, not with the readings.
    """
    files = detect_metric(station_feed_headers(feed_files)).withColumnRenamed("measure_column", "measure")
    lines = timed_lines(files, feed_rows).where("value is not null")
    readings = lines.repartition(*KEY).groupBy(*KEY, "file_name").agg(F.min_by("value", "line_no").alias("value"))
    held = readings.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("file_name", "value"))).alias("held"))
    # Files with equal numbers get the same place: that of the number's first file.
    values = F.col("held.value")
    places = F.transform("held", lambda h: F.struct(h["file_name"].alias("file"), F.array_position(values, h["value"]).alias("place")))
    ways = held.groupBy(places.alias("ways")).agg(
        F.count("*").alias("n"), F.min("acquisition_time").alias("first_time"), F.max("acquisition_time").alias("last_time")
    )
    # Readings of one file alone are a way too, so the few ways also tell how many readings each file has.
    ways = cut_lineage(ways)
    firsts = ways.select("*", F.explode("ways").alias("a"))
    totals = firsts.groupBy(F.col("a.file").alias("file_name")).agg(F.sum("n").alias("n"))
    pairs = firsts.select("n", "first_time", "last_time", "a", F.explode(F.filter("ways", lambda b: b["file"] > F.col("a.file"))).alias("b"))
    shared = pairs.groupBy(F.col("a.file").alias("file_a"), F.col("b.file").alias("file_b")).agg(
        F.sum("n").alias("shared"),
        F.sum(F.when(F.col("a.place") == F.col("b.place"), F.col("n")).otherwise(0)).alias("agreeing"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    of = lambda side: totals.select(F.col("file_name").alias(f"file_{side}"), F.col("n").alias(f"readings_{side}"))
    return shared.join(of("a"), "file_a").join(of("b"), "file_b").select(
        "file_a", "file_b", "readings_a", "readings_b", "shared", "agreeing", "first_time", "last_time"
    )
