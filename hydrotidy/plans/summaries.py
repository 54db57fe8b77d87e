"""National summaries over all feeds: the station register, rain against rivers, water found by survey, gauges and dams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotidy.functions.numbers import clip, to_number
from hydrotidy.functions.text import clean_state, strip_ws
from hydrotidy.operators.sphere import nearest_sites
from hydrotidy.plans.gis import build_dam_register, build_waterbody_atlas, phase_of
from hydrotidy.plans.lines import kept_lines, station_lines
from hydrotidy.session import cut_lineage
from hydrotidy.sources.catalog import station_feed_files
from hydrotidy.sources.headers import detect_metric

# Readings of at least this many mm count as heavy rain.
HEAVY_RAIN_MM = 50


def station_register(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Where each station lies, what it measures and for which period it has readings.

    One row per station and measure. Coordinates are the median of all usable ones. Lines are counted by their place
    and by their time before stations are put together, so a station with a large share of all lines stays small.
    """
    measures = detect_metric(station_feed_files(feed_files)).select("file_name", F.col("measure_column").alias("measure"))
    lines = station_lines(feed_rows).join(measures, "file_name").where("station_clean != ''").withColumnRenamed("station_clean", "name")
    state = clean_state(F.col("state"))
    placed = lines.groupBy(
        "name",
        "measure",
        "file_name",
        F.when(state != "", state).alias("in_state"),
        F.when(F.col("lat") > 0, F.col("lat")).alias("north"),
        F.when(F.col("lon") > 0, F.col("lon")).alias("east"),
    ).agg(F.count("*").alias("n"))
    stations = placed.groupBy("name", "measure").agg(
        F.array_sort(F.collect_set("in_state")).alias("states"),
        F.percentile("north", 0.5, F.col("n")).alias("latitude"),
        F.percentile("east", 0.5, F.col("n")).alias("longitude"),
        F.count_distinct("file_name").alias("files"),
    )
    times = lines.where("v is not null and acquisition_time is not null").select("name", "measure", "acquisition_time").distinct()
    periods = times.groupBy("name", "measure").agg(
        F.count("*").alias("readings"), F.min("acquisition_time").alias("first_time"), F.max("acquisition_time").alias("last_time")
    )
    return stations.join(periods, ["name", "measure"], "left").select(
        F.col("name").alias("station"),
        "measure",
        "states",
        "latitude",
        "longitude",
        "files",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "first_time",
        "last_time",
    )


def rain_and_river_by_day(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Each basin's mean daily rainfall beside the largest rise of its rivers on that day.

    Nothing is filled. A reading that several files hold counts once, with its largest value.
    """
    metrics = detect_metric(station_feed_files(feed_files)).where(F.col("metric").isin("Hourly_Rainfall_mm", "Water_Level_m"))
    rain = F.col("metric") == "Hourly_Rainfall_mm"
    lines = kept_lines(feed_rows).where("v is not null").join(metrics, "file_name")
    lines = lines.withColumns({"basin": clean_state(F.col("basin")), "v": F.when(rain, clip(F.col("v"))).otherwise(F.col("v"))})
    lines = lines.where(~F.col("basin").isin("", "-"))
    readings = lines.groupBy("metric", "basin", "station_clean", "acquisition_time").agg(F.max("v").alias("v"))
    stations = readings.groupBy("metric", "basin", "station_clean", F.to_date("acquisition_time").alias("day")).agg(
        F.sum("v").alias("total"), (F.max("v") - F.min("v")).alias("rise"), F.count_if(F.col("v") >= HEAVY_RAIN_MM).alias("heavy")
    )
    return stations.groupBy("basin", "day").agg(
        F.avg(F.when(rain, F.col("total"))).alias("rain_mm"),
        F.count_if(rain).alias("rain_stations"),
        F.coalesce(F.sum(F.when(rain, F.col("heavy"))), F.lit(0)).alias("heavy_readings"),
        F.max(F.when(~rain, F.col("rise"))).alias("rise_m"),
        F.count_if(~rain).alias("river_stations"),
    )


def _survey_flags(cells: DataFrame) -> DataFrame:
    """Atlas cells with the survey (``2022-04``) and the lower-case ``flag`` of those that say whether there was water."""
    code = F.lower(F.replace(F.regexp_replace("column_name", "(?i)^Water_Presence_", ""), F.lit("_"), F.lit("")))
    month = F.when(F.col("code").startswith("apr"), "-04").otherwise("-11")
    survey = F.when(F.col("code").rlike("^(apr|nov)[0-9]{2}$"), F.concat(F.lit("20"), F.right("code", F.lit(2)), month))
    return cells.withColumn("code", code).withColumn("survey", survey).withColumn("flag", F.when(F.col("survey").isNotNull(), F.lower("value")))


def water_presence_by_survey(feed_files: DataFrame, features: DataFrame) -> DataFrame:
    """How many mapped water bodies held water and how many were dry, per state, phase and survey month."""
    named = _survey_flags(build_waterbody_atlas(feed_files, features))
    # A record's state stands in another of its cells, so the cells of each record meet first.
    records = named.groupBy("group_key", "record_no").agg(
        F.max(F.when(F.col("column_name") == "State_Name", F.col("value"))).alias("state"),
        F.collect_list(F.when(F.col("flag").isin("yes", "no"), F.struct("code", "survey", "flag"))).alias("flags"),
    )
    found = records.select("state", phase_of(F.col("group_key")).alias("phase"), F.inline("flags"))
    counts = found.groupBy("state", "phase", "survey").agg(
        F.count_if(F.col("flag") == "yes").alias("with_water"), F.count_if(F.col("flag") == "no").alias("dry")
    )
    return counts.withColumn("share", F.col("with_water") / (F.col("with_water") + F.col("dry")))


def drying_water_bodies(feed_files: DataFrame, features: DataFrame) -> DataFrame:
    """Water bodies that were dry in their latest survey, over both phases and all states.

    A water body is wet in a survey if any of its records says so. ``dry_since`` is the first survey after the last wet
    one that found it dry; surveys that left it out don't count.
    """
    cells = _survey_flags(build_waterbody_atlas(feed_files, features))
    records = cells.groupBy("group_key", "record_no").agg(
        F.max(F.when(F.col("column_name") == "UUID", F.col("value"))).alias("uuid"),
        F.max(F.when(F.col("column_name") == "GIS_Area_ha", F.col("number"))).alias("area_ha"),
        F.array_distinct(F.collect_list(F.when(F.col("flag") == "yes", F.col("survey")))).alias("wet"),
        F.array_distinct(F.collect_list(F.when(F.col("flag") == "no", F.col("survey")))).alias("dry"),
    )
    records = records.where(strip_ws(F.col("uuid")) != "")
    # Sets of surveys stay short, however often a water body is recorded.
    outcomes = records.select("uuid", "area_ha", F.explode_outer(F.concat(_outcomes("wet", True), _outcomes("dry", False))).alias("o"))
    surveys = outcomes.groupBy("uuid", "o.survey").agg(F.max("o.wet").alias("wet"), F.max("area_ha").alias("area_ha"))
    bodies = surveys.groupBy("uuid").agg(
        F.max("survey").alias("last_survey"),
        F.max(F.when(F.col("wet"), F.col("survey"))).alias("last_wet"),
        F.collect_list(F.when(~F.col("wet"), F.col("survey"))).alias("dry"),
        F.count("survey").alias("surveys"),
        F.max("area_ha").alias("area_ha"),
    )
    since = F.array_min(F.filter("dry", lambda s: F.col("last_wet").isNull() | (s > F.col("last_wet"))))
    return bodies.withColumn("dry_since", since).where("dry_since is not null").select(
        "uuid", "last_survey", "dry_since", "last_wet", "surveys", "area_ha"
    )


def _outcomes(surveys: str, wet: bool) -> Column:
    return F.transform(surveys, lambda s: F.struct(s.alias("survey"), F.lit(wet).alias("wet")))


def _on_map(lat: Column, lon: Column) -> Column:
    """True for coordinates of the north-eastern quarter of the globe; zeros and junk are not."""
    return (lat > 0) & (lat <= 90) & (lon > 0) & (lon <= 180)


def nearest_dam(feed_files: DataFrame, feed_rows: DataFrame, features: DataFrame) -> DataFrame:
    """Each river gauge (station and place) with the dam nearest to it along the Earth's surface, however far.

    A gauge that reports from two places counts twice. Dams and gauges without usable coordinates are left out; ties go to
    the dam registered first.
    """
    name = F.lower("file_name")
    lines = station_lines(feed_rows).where(name.startswith("rwl_") | name.startswith("river_discharge_"))
    gauges = cut_lineage(lines.where(_on_map(F.col("lat"), F.col("lon"))).select(F.col("station_clean").alias("station"), "lat", "lon").distinct())
    cell = lambda column: F.max(F.when(F.col("column_name") == column, F.col("value")))
    dams = build_dam_register(feed_files, features).groupBy("record_no").agg(
        to_number(cell("Latitude")).alias("lat"), to_number(cell("Longitude")).alias("lon"), cell("Dam_Name").alias("dam_name")
    )
    dams = cut_lineage(dams.where(_on_map(F.col("lat"), F.col("lon"))).withColumnRenamed("record_no", "id"))
    nearest = nearest_sites(gauges, dams.select("id", "lat", "lon")).join(dams.select("id", "dam_name"), "id")
    return gauges.join(nearest, ["lat", "lon"]).select(
        "station", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), F.col("id").alias("dam_record"), "dam_name", "distance_km"
    )
