"""Data-quality, coverage and model-training eligibility reports.

Every report is a handful of small aggregates over raw lines joined to the
catalog and to the fixed state lookups.  Lookups are broadcast after a size
check; catalog-sized aggregates are joined with the planner's choice (with
adaptive execution they become broadcast joins at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrotidy.functions.numbers import to_number
from hydrotidy.functions.text import is_missing_cell
from hydrotidy.operators.profile import EVENT_THRESHOLDS, duplicate_counts, half_even_ratio, line_stats, missing_cells_over_header, size_text, units_text
from hydrotidy.plans.lines import station_feed_rows
from hydrotidy.sources.catalog import rainfall_files, station_feed_files

ELIGIBLE = "[ELIGIBLE]"
LOW_SAMPLES = "[LOW SAMPLES - Needs Imputation]"
NOT_ELIGIBLE = "[NOT ELIGIBLE]"
AVAILABLE = "[AVAILABLE]"
EMPTY = "[EMPTY / NO DATA]"
NO_DATASET = "[NO DATASET FILE]"
NO_FILE = "[NO FILE]"

MIN_ROWS = 1000
MIN_VALID = 500
CORPUS_MIN_ROWS = 500_000
CORPUS_MIN_EVENTS = 100
PROFILE_MIN_BYTES = 100


def _rainfall_rows(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    files = rainfall_files(feed_files).select("file_name")
    return feed_rows.join(files, "file_name", "left_semi")


def dataset_state(feed_rows: DataFrame, default: str | None = None) -> DataFrame:
    """State of each station file: first non-null state in line order, untrimmed.

    Falls back to the file name, or to ``default`` when given.
    """
    stats = line_stats(station_feed_rows(feed_rows)).select("file_name", "first_state")
    fallback = F.col("file_name") if default is None else F.lit(default)
    return stats.select("file_name", F.coalesce(F.col("first_state"), fallback).alias("state"))


def null_profile(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Missing cells over the header's columns and missing rainfall, per station file."""
    files = station_feed_files(feed_files).select("file_name", "header")
    stats = line_stats(station_feed_rows(feed_rows))
    j = files.join(stats, "file_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    cols = F.size("header").cast("int")
    missing = missing_cells_over_header(stats, files)
    rain = F.lower(F.col("file_name")).contains("rainfall")
    return j.select(
        "file_name",
        rows.alias("rows"),
        cols.alias("cols"),
        missing.alias("missing_cells"),
        F.when(rows * cols == 0, F.lit(0.0)).otherwise(missing * F.lit(100.0) / (rows * cols)).alias("missing_pct"),
        F.when(rain, F.coalesce(F.col("rain_missing"), F.lit(0))).cast("long").alias("rain_missing"),
        F.when(rain, F.coalesce(F.col("valid"), F.lit(0))).cast("long").alias("rain_valid"),
    )


def extents(feed_rows: DataFrame) -> DataFrame:
    """Time and coordinate ranges of each station file with lines, before dedup."""
    return line_stats(station_feed_rows(feed_rows)).select(
        "file_name", "min_time", "max_time", "min_lat", "max_lat", "min_lon", "max_lon"
    )


def count_stations(feed_rows: DataFrame) -> DataFrame:
    """Distinct raw station names per station file (exact text, nulls not counted)."""
    return line_stats(station_feed_rows(feed_rows)).select("file_name", F.col("stations").cast("long"))


def count_extreme_events(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Readings at or above 50 mm and 100 mm per rainfall file, over all lines."""
    return line_stats(_rainfall_rows(feed_files, feed_rows)).select(
        "file_name", F.col("events_50").cast("long"), F.col("events_100").cast("long")
    )


def check_coordinates(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Whether every line of a station file has both coordinates above 0 (true if no lines)."""
    files = station_feed_files(feed_files).select("file_name")
    stats = line_stats(station_feed_rows(feed_rows)).select("file_name", "coords_ok")
    return files.join(stats, "file_name", "left").select("file_name", F.coalesce(F.col("coords_ok"), F.lit(True)).alias("coords_ok"))


def station_universe(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Distinct raw station names over all rainfall files (null is one value)."""
    return _rainfall_rows(feed_files, feed_rows).select("station").distinct()


def corpus_verdict(
    feed_files: DataFrame,
    feed_rows: DataFrame,
    min_rows: int = CORPUS_MIN_ROWS,
    min_events: int = CORPUS_MIN_EVENTS,
) -> DataFrame:
    """One row: totals over the rainfall corpus and whether it is large enough to train on.

    ``stations`` counts distinct raw names over all rainfall files, a null
    name counting as one more, in the same global aggregate as the totals.
    """
    lines = _rainfall_rows(feed_files, feed_rows)
    v = to_number(F.col("reading"))
    totals = lines.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_if(v.isNotNull()).cast("long").alias("valid_readings"),
        (F.count_distinct("station") + F.coalesce(F.max(F.col("station").isNull().cast("int")), F.lit(0))).cast("long").alias("stations"),
        F.count_if(v >= EVENT_THRESHOLDS[0]).cast("long").alias("events_50"),
        F.count_if(v >= EVENT_THRESHOLDS[1]).cast("long").alias("events_100"),
    )
    return totals.select(
        "total_rows",
        "valid_readings",
        "stations",
        "events_50",
        "events_100",
        ((F.col("total_rows") > min_rows) & (F.col("events_50") > min_events)).alias("passes"),
    )


def lookup_state_code(feed_files: DataFrame, feed_rows: DataFrame, state_list: DataFrame) -> DataFrame:
    """Each rainfall file's state (default ``Unknown``) and its official code, else ``N/A``."""
    files = rainfall_files(feed_files).select("file_name")
    states = dataset_state(_rainfall_rows(feed_files, feed_rows), default="Unknown")
    codes = state_list.select(F.col("state_name").alias("state"), "state_code")
    j = files.join(states, "file_name", "left").withColumn("state", F.coalesce(F.col("state"), F.lit("Unknown")))
    return j.join(codes, "state", "left").select("file_name", "state", F.coalesce(F.col("state_code"), F.lit("N/A")).alias("state_code"))


def states_present(feed_files: DataFrame, feed_rows: DataFrame, state_list: DataFrame) -> DataFrame:
    """Official states and territories named as the state of at least one rainfall file."""
    found = lookup_state_code(feed_files, feed_rows, state_list).select(F.col("state").alias("state_name"))
    return state_list.join(found, "state_name", "left_semi").select("state_name", "state_code", "kind")


def states_missing(feed_files: DataFrame, feed_rows: DataFrame, state_list: DataFrame) -> DataFrame:
    """Official states and territories that no rainfall file names, with their kind."""
    found = lookup_state_code(feed_files, feed_rows, state_list).select(F.col("state").alias("state_name"))
    return state_list.join(found, "state_name", "left_anti").select("state_name", "state_code", "kind")


def coverage_matrix(state_list: DataFrame, expected_feeds: DataFrame, feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Expected rainfall files per state or territory: present, empty, or none at all.

    Territories are matched on their code exactly like states.
    """
    present = expected_feeds.join(feed_files.select("file_name"), "file_name", "left_semi").select("file_name", "state_code")
    counts = (
        feed_rows.join(present.select("file_name"), "file_name", "left_semi")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~is_missing_cell(F.col("reading"))).alias("valid"))
    )
    files = present.join(counts, "file_name", "left")
    states = state_list.select("state_name", "state_code", "kind")
    with_files = states.join(files, "state_code", "inner")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    valid = F.coalesce(F.col("valid"), F.lit(0)).cast("long")
    listed = with_files.select(
        "state_name",
        "state_code",
        "kind",
        "file_name",
        rows.alias("rows"),
        valid.alias("valid"),
        F.when((rows == 0) | (valid == 0), F.lit(EMPTY)).otherwise(F.lit(AVAILABLE)).alias("status"),
    )
    none = states.join(present, "state_code", "left_anti").select(
        "state_name",
        "state_code",
        "kind",
        F.lit(NO_FILE).alias("file_name"),
        F.lit(0).cast("long").alias("rows"),
        F.lit(0).cast("long").alias("valid"),
        F.lit(NO_DATASET).alias("status"),
    )
    return listed.unionByName(none)


def coverage_summary(state_list: DataFrame, expected_feeds: DataFrame, feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Per kind: how many states or territories have at least one available rainfall file."""
    matrix = coverage_matrix(state_list, expected_feeds, feed_files, feed_rows)
    avail = matrix.where(F.col("status") == AVAILABLE).groupBy("kind").agg(F.count_distinct("state_code").alias("available"))
    totals = state_list.groupBy("kind").agg(F.count(F.lit(1)).alias("total"))
    j = totals.join(avail, "kind", "left")
    available = F.coalesce(F.col("available"), F.lit(0)).cast("long")
    return j.select("kind", F.col("total").cast("long"), available.alias("available"), (F.col("total") - available).cast("long").alias("without"))


def rainfall_coverage(state_list: DataFrame, expected_feeds: DataFrame, feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """The coverage matrix with a stable position by state name (bytes), then file name."""
    m = coverage_matrix(state_list, expected_feeds, feed_files, feed_rows)
    w = Window.orderBy(F.col("state_name").asc(), F.col("file_name").asc())
    return m.select(F.row_number().over(w).cast("int").alias("position"), *m.columns)


def eligibility_status(feed_files: DataFrame, feed_rows: DataFrame, min_rows: int = MIN_ROWS, min_valid: int = MIN_VALID) -> DataFrame:
    """Training eligibility of each rainfall file from its raw line counts and coordinates."""
    files = rainfall_files(feed_files).select("file_name")
    stats = line_stats(_rainfall_rows(feed_files, feed_rows)).select("file_name", "rows", "valid", "coords_ok")
    j = files.join(stats, "file_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    valid = F.coalesce(F.col("valid"), F.lit(0)).cast("long")
    ok = F.coalesce(F.col("coords_ok"), F.lit(True))
    status = F.when((rows >= min_rows) & (valid > min_valid) & ok, F.lit(ELIGIBLE)).when(rows > 0, F.lit(LOW_SAMPLES)).otherwise(F.lit(NOT_ELIGIBLE))
    return j.select("file_name", rows.alias("rows"), valid.alias("valid"), ok.alias("coords_ok"), status.alias("status"))


def _date_span(min_time, max_time):
    span = F.concat(F.date_format(min_time, "yyyy-MM-dd"), F.lit(" to "), F.date_format(max_time, "yyyy-MM-dd"))
    return F.when(min_time.isNull() | max_time.isNull(), F.lit("N/A")).otherwise(span)


def format_report_fields(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Size, missing share and date span of each station file as report text."""
    files = station_feed_files(feed_files).select("file_name", "size_bytes", "header")
    stats = line_stats(station_feed_rows(feed_rows))
    j = files.join(stats, "file_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    cols = F.size("header").cast("long")
    missing = missing_cells_over_header(stats, files)
    pct = F.when(rows * cols == 0, F.lit("0.00")).otherwise(units_text(half_even_ratio(missing * 100, rows * cols)))
    return j.select(
        "file_name",
        size_text(F.col("size_bytes")).alias("size_text"),
        pct.alias("missing_pct_text"),
        _date_span(F.col("min_time"), F.col("max_time")).alias("date_span"),
    )


def order_report(feed_files: DataFrame) -> DataFrame:
    """Station files with their 1-based position by file name (UTF-8 byte order)."""
    files = station_feed_files(feed_files).select("file_name")
    return files.select("file_name", F.row_number().over(Window.orderBy("file_name")).cast("int").alias("position"))


def profile_feeds(feed_files: DataFrame, feed_rows: DataFrame, state_list: DataFrame, min_bytes: int = PROFILE_MIN_BYTES) -> DataFrame:
    """One profile row per rainfall file of at least ``min_bytes``: size, rows, stations, dates, gaps."""
    files = rainfall_files(feed_files).where(F.col("size_bytes") >= min_bytes).select("file_name", "size_bytes", "header")
    lines = _rainfall_rows(feed_files, feed_rows)
    stats = line_stats(lines)
    dups = duplicate_counts(lines).select("file_name", "duplicate_lines")
    codes = lookup_state_code(feed_files, feed_rows, state_list)
    j = files.join(stats, "file_name", "left").join(dups, "file_name", "left").join(codes, "file_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    cols = F.size("header").cast("long")
    missing = missing_cells_over_header(stats, files)
    missing_pct = F.when(rows * cols == 0, F.lit(0.0)).otherwise(half_even_ratio(missing * 100, rows * cols) / F.lit(100.0))
    rain_pct = F.when(rows == 0, F.lit(0.0)).otherwise(half_even_ratio(F.coalesce(F.col("rain_missing"), F.lit(0)) * 100, rows) / F.lit(100.0))
    return j.select(
        "file_name",
        "state_code",
        "state",
        size_text(F.col("size_bytes")).alias("file_size"),
        F.col("size_bytes").cast("long"),
        rows.alias("rows"),
        cols.cast("int").alias("cols"),
        F.coalesce(F.col("stations"), F.lit(0)).cast("long").alias("stations"),
        F.date_format("min_time", "yyyy-MM-dd").alias("min_date"),
        F.date_format("max_time", "yyyy-MM-dd").alias("max_date"),
        F.coalesce(F.col("duplicate_lines"), F.lit(0)).cast("long").alias("dup_rows"),
        missing_pct.alias("missing_pct"),
        rain_pct.alias("rainfall_null_pct"),
    )


def assess_training_eligibility(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Eligibility per rainfall file with its state, event counts, stations and date span."""
    files = rainfall_files(feed_files).select("file_name")
    stats = line_stats(_rainfall_rows(feed_files, feed_rows))
    j = files.join(stats, "file_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    valid = F.coalesce(F.col("valid"), F.lit(0)).cast("long")
    ok = F.coalesce(F.col("coords_ok"), F.lit(True))
    status = F.when((rows >= MIN_ROWS) & (valid > MIN_VALID) & ok, F.lit(ELIGIBLE)).when(rows > 0, F.lit(LOW_SAMPLES)).otherwise(F.lit(NOT_ELIGIBLE))
    zero = F.lit(0).cast("long")
    return j.select(
        "file_name",
        F.coalesce(F.col("first_state"), F.col("file_name")).alias("state"),
        rows.alias("rows"),
        valid.alias("valid"),
        F.coalesce(F.col("events_50"), zero).cast("long").alias("events_50"),
        F.coalesce(F.col("events_100"), zero).cast("long").alias("events_100"),
        F.coalesce(F.col("stations"), zero).cast("long").alias("stations"),
        ok.alias("coords_ok"),
        _date_span(F.col("min_time"), F.col("max_time")).alias("date_span"),
        status.alias("status"),
    )
