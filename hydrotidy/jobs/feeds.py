"""Jobs over the catalog and the raw station lines: headers, roles, parsing, fills.

Each job reads the raw tables under a data root and returns one DataFrame.
They expose the building blocks of the cleaners one at a time, so a data
team can inspect any single step over a whole feed collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotidy.functions import numbers as num
from hydrotidy.functions import text as txt
from hydrotidy.functions import times as tm
from hydrotidy.operators.coords import fill_coords_from_district as fill_from_centre
from hydrotidy.operators.fill import backward_fill as carry_backward
from hydrotidy.operators.fill import fill_with_median
from hydrotidy.operators.fill import forward_fill as carry_forward
from hydrotidy.operators.idw import idw_estimates
from hydrotidy.operators.profile import duplicate_counts
from hydrotidy.plans.lines import canonical_schema_select, kept_lines, station_feed_rows, station_lines
from hydrotidy.session import cut_lineage
from hydrotidy.sources import catalog, headers
from hydrotidy.sources.tables import Tables


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).feed_rows


def _files(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).feed_files


# ------------------------------------------------------------------ catalog and headers


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every raw file with size, family and processing status."""
    t = Tables(spark, root)
    return catalog.file_catalog(t.feed_files, [t.feed_rows, t.reservoir_log, t.quality_samples])


def gate_files(spark: SparkSession, root: str) -> DataFrame:
    """CSV files a cleaning run reads, with the too-small flag."""
    return catalog.gate_files(_files(spark, root))


def route_files(spark: SparkSession, root: str) -> DataFrame:
    """The cleaner each CSV feed goes to."""
    return catalog.route_files(_files(spark, root))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Raw and clean header names by position."""
    return headers.normalize_headers(_files(spark, root))


def resolve_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role columns of every station feed."""
    return headers.resolve_roles(catalog.station_feed_headers(_files(spark, root)))


def detect_metric(spark: SparkSession, root: str) -> DataFrame:
    """Measure column and metric name of every station feed."""
    return headers.detect_metric(catalog.station_feed_headers(_files(spark, root)))


# ------------------------------------------------------------------ per-line expressions


def clean_station(spark: SparkSession, root: str) -> DataFrame:
    """Station names trimmed with trailing dots removed."""
    return _rows(spark, root).select("file_name", "line_no", txt.clean_station(F.col("station")).alias("station_clean"))


def clean_region(spark: SparkSession, root: str) -> DataFrame:
    """State trimmed; district trimmed and upper-cased."""
    return _rows(spark, root).select(
        "file_name", "line_no", txt.clean_state(F.col("state")).alias("state_clean"), txt.clean_district(F.col("district")).alias("district_clean")
    )


def to_number(spark: SparkSession, root: str) -> DataFrame:
    """Readings as numbers; anything that is not a plain decimal is null."""
    return _rows(spark, root).select("file_name", "line_no", num.to_number(F.col("reading")).alias("value"))


def parse_day_first(spark: SparkSession, root: str) -> DataFrame:
    """Acquisition times parsed day first."""
    return _rows(spark, root).select("file_name", "line_no", tm.parse_day_first(F.col("acq_time")).alias("acquisition_time"))


def format_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Parsed acquisition times as fixed text."""
    return _rows(spark, root).select("file_name", "line_no", tm.format_timestamp(tm.parse_day_first(F.col("acq_time"))).alias("time_text"))


def clip_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Rainfall readings clamped into [0, 400] mm."""
    rows = _rows(spark, root).where(catalog.is_rainfall_name(F.col("file_name")))
    v = num.to_number(F.col("reading"))
    return rows.select("file_name", "line_no", v.alias("raw_value"), num.clip(v, 0.0, 400.0).alias("clipped"))


def round_half_even(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates to 6 places and readings to 3, ties to even."""
    return _rows(spark, root).select(
        "file_name",
        "line_no",
        num.round_half_even(num.to_number(F.col("latitude")), 6).alias("latitude_r"),
        num.round_half_even(num.to_number(F.col("longitude")), 6).alias("longitude_r"),
        num.round_half_even(num.to_number(F.col("reading")), 3).alias("value_r"),
    )


# ------------------------------------------------------------------ dedup and fills over kept lines


def drop_invalid_times(spark: SparkSession, root: str) -> DataFrame:
    """Station lines whose time parses."""
    lines = station_lines(_rows(spark, root)).where(F.col("acquisition_time").isNotNull())
    return lines.select("file_name", "line_no", "acquisition_time")


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First line per (file, clean station, time)."""
    return kept_lines(_rows(spark, root)).select("file_name", "line_no", F.col("station_clean").alias("station"), "acquisition_time")


def count_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Lines, invalid times, repeated keys and repeated whole lines per station file."""
    rows = station_feed_rows(_rows(spark, root))
    totals = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(tm.parse_day_first(F.col("acq_time")).isNull()).cast("long").alias("invalid_times"),
    )
    dups = duplicate_counts(rows)
    j = totals.join(dups, "file_name", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "file_name",
        "rows",
        "invalid_times",
        F.coalesce(F.col("duplicate_keys"), zero).alias("duplicate_keys"),
        F.coalesce(F.col("duplicate_lines"), zero).alias("duplicate_lines"),
    )


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each station's last known reading carried forward in file order."""
    kept = cut_lineage(kept_lines(_rows(spark, root)).select("file_name", "line_no", "station_clean", "v"))
    ff = carry_forward(kept, "v", "filled_value", ["file_name", "station_clean"])
    return ff.select("file_name", "line_no", F.col("v").alias("raw_value"), "filled_value")


def backward_fill(spark: SparkSession, root: str) -> DataFrame:
    """What the forward fill left, filled from the next known value later in the file."""
    kept = cut_lineage(kept_lines(_rows(spark, root)).select("file_name", "line_no", "station_clean", "v"))
    ff = cut_lineage(carry_forward(kept, "v", "_ff", ["file_name", "station_clean"]))
    bf = carry_backward(ff, "_ff", "back_value", ["file_name"])
    return bf.select("file_name", "line_no", "back_value")


def fill_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing coordinates from the file median, then (20, 78)."""
    kept = cut_lineage(kept_lines(_rows(spark, root)).select("file_name", "line_no", "lat", "lon"))
    out = fill_with_median(kept, "lat", "latitude_f", ["file_name"], 20.0)
    out = fill_with_median(out, "lon", "longitude_f", ["file_name"], 78.0)
    return out.select("file_name", "line_no", "latitude_f", "longitude_f")


def fill_coords_from_district(spark: SparkSession, root: str) -> DataFrame:
    """Missing coordinates from the district centre, in files that miss a latitude."""
    t = Tables(spark, root)
    kept = cut_lineage(kept_lines(t.feed_rows).select("file_name", "line_no", "district", "lat", "lon"))
    out = fill_from_centre(kept, t.district_centres, ["file_name"])
    return out.select("file_name", "line_no", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "filled_from_centre")


def fill_constant(spark: SparkSession, root: str) -> DataFrame:
    """Missing readings replaced with 0."""
    kept = kept_lines(_rows(spark, root))
    return kept.select("file_name", "line_no", F.coalesce(F.col("v"), F.lit(0.0)).alias("value"))


def project_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Kept station lines in the canonical observation layout, before any filling."""
    t = Tables(spark, root)
    kept = kept_lines(t.feed_rows)
    metrics = headers.detect_metric(t.feed_files).select("file_name", "metric")
    out = kept.join(metrics, "file_name", "left").select(
        "file_name",
        "line_no",
        F.col("station_clean").alias("station"),
        txt.clean_state(F.col("state")).alias("state"),
        txt.clean_district(F.col("district")).alias("district"),
        *[F.coalesce(F.col(c), F.lit("-")).alias(c) for c in ("tehsil", "block", "river", "basin")],
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "acquisition_time",
        "metric",
        F.col("v").alias("value"),
    )
    return canonical_schema_select(out)


def impute_idw(spark: SparkSession, root: str) -> DataFrame:
    """IDW estimates for every kept rainfall line with no reading."""
    rows = _rows(spark, root).where(catalog.is_rainfall_name(F.col("file_name")))
    kept = kept_lines(rows).withColumn("vc", num.clip(F.col("v")))
    kept = cut_lineage(kept.select("file_name", "line_no", "lat", "lon", "vc"))
    return idw_estimates(kept, ["file_name"], value="vc")
