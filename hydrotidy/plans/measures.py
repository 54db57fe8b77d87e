"""Observations of every measure that a station file carries, whatever the file's columns.

Which column plays which part is decided once per file, on its header; the records then pick their cells by position. The
result is long: one row per record and measure, all other columns kept as name and value pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotidy.functions.numbers import to_number
from hydrotidy.functions.text import clean_station, sanitize_text
from hydrotidy.functions.times import parse_day_first
from hydrotidy.operators.dedup import keep_first
from hydrotidy.session import cut_lineage
from hydrotidy.sources.csv_bytes import RANGE_BYTES, scan_csv_records
from hydrotidy.sources.headers import DEFAULT_ROLES, clean_names, role_position

ROLES = tuple(r for r in DEFAULT_ROLES if r.role in ("station", "time", "latitude", "longitude"))


def column_plan(headers: DataFrame) -> DataFrame:
    """Per file, from its ``header``: the place of each role, and name and place of its measures and other columns.

    Measures are the columns right of the time column. Of equal names only the leftmost counts.
    """
    plan = headers.withColumn("names", clean_names(F.transform("header", lambda c: F.coalesce(c, F.lit("")))))
    plan = plan.withColumns({r.role: role_position(F.col("names"), r) for r in ROLES})
    columns = F.transform("names", lambda name, i: F.struct(name.alias("name"), (i + 1).alias("place")))
    taken = F.array_compact(F.array(*(r.role for r in ROLES)))
    first = lambda c: (F.array_position("names", c["name"]) == c["place"]) & ~F.array_contains(taken, c["place"])
    plan = plan.withColumn("columns", F.filter(columns, first))
    right = lambda c: F.coalesce(c["place"] > F.col("time"), F.lit(False))
    return plan.withColumns({"measures": F.filter("columns", right), "others": F.array_sort(F.filter("columns", lambda c: ~right(c)))}).drop("columns", "names")


def cell(place: Column) -> Column:
    """The record's cell at a place from 1, null where the record or the file has none."""
    return F.when(place <= F.size("cells"), F.get("cells", place - 1))


def clean_all_measures(files: DataFrame, range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Clean station files held as bytes (``file_name, content``); returns observations and one status row per file.

    Records of a file that are equal in every cell are kept once, then those without a valid time are dropped. Every cell
    of a measure that holds a number gives an observation: ``file_name, record_no, measure, station, acquisition_time,
    latitude, longitude, value, details``. ``details`` holds all columns that are neither measures nor in a role, ordered
    by name. Values are neither filled nor clipped.

    Status: ``cleaned``, ``skipped`` (no records) or ``failed`` (no time column), with the number of records and
    observations. Files don't affect each other.
    """
    records = cut_lineage(scan_csv_records(files, range_bytes))
    plan = cut_lineage(column_plan(records.where("record_no = 0").select("file_name", F.col("cells").alias("header"))))
    body = records.where("record_no > 0").join(plan.where("time is not null"), "file_name")
    # Cells missing at a record's end are empty ones; cells beyond the header are none.
    body = body.withColumn("cells", F.transform("header", lambda _, i: F.get("cells", i)))
    kept = keep_first(body.drop("header"), ["file_name", "cells"], "record_no")
    timed = kept.withColumn("acquisition_time", parse_day_first(cell(F.col("time")))).where("acquisition_time is not null")
    values = F.transform("measures", lambda m: F.struct(m["name"].alias("measure"), to_number(cell(m["place"])).alias("value")))

    def detail(c: Column) -> Column:
        text = sanitize_text(cell(c["place"]))
        return F.struct(c["name"].alias("name"), F.when(text != "", text).alias("value"))

    observations = timed.select(
        "file_name",
        "record_no",
        F.explode(F.filter(values, lambda v: v["value"].isNotNull())).alias("observed"),
        clean_station(cell(F.col("station"))).alias("station"),
        "acquisition_time",
        to_number(cell(F.col("latitude"))).alias("latitude"),
        to_number(cell(F.col("longitude"))).alias("longitude"),
        F.transform("others", detail).alias("details"),
    )
    observations = cut_lineage(observations.select("file_name", "record_no", "observed.measure", "station", "acquisition_time", "latitude", "longitude", "observed.value", "details"))

    counts = records.where("record_no > 0").groupBy("file_name").agg(F.count("*").alias("records"))
    found = observations.groupBy("file_name").agg(F.count("*").alias("observations"))
    status = files.select("file_name").join(plan.select("file_name", "time"), "file_name", "left").join(counts, "file_name", "left").join(found, "file_name", "left")
    state = F.when(F.col("records").isNull(), "skipped").when(F.col("time").isNull(), "failed").otherwise("cleaned")
    return observations, status.select("file_name", state.alias("status"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "observations")))
