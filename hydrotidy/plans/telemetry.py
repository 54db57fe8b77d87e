"""Station-feed cleaners: master, rainfall with IDW, hydrology, climate, lean climate.

Each cleaner is one Spark plan over all files at once, keyed by
``file_name``: a file is the scope of every dedup, fill, median and report
row.  Per-file decisions (status, roles, metric) come from a feed plan built
on the catalog; per-file statistics (eligibility, medians) are small
aggregates joined back to the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotidy.functions.numbers import clip, round_half_even, to_number
from hydrotidy.functions.text import clean_district, clean_state
from hydrotidy.functions.times import parse_day_first
from hydrotidy.operators.coords import attach_district_centre
from hydrotidy.operators.dedup import keep_first
from hydrotidy.operators.fill import DEFAULT_BLOCK_LINES, backward_fill, forward_fill
from hydrotidy.operators.idw import location_estimates
from hydrotidy.operators.joins import join_null_safe
from hydrotidy.plans.lines import DEDUP_KEYS, bind_lines, canonical_schema_select, canonical_text, derive
from hydrotidy.session import cut_lineage
from hydrotidy.sources.catalog import MIN_BYTES, is_copy_or_lock, is_rainfall_name, route, station_feed_files
from hydrotidy.sources.headers import (
    CLIMATE_METRICS,
    DEFAULT_ROLES,
    HYDROLOGY_METRICS,
    LEAN_COLUMN_METRICS,
    MASTER_METRICS,
    RAINFALL_METRICS,
    MetricProfile,
    Role,
    roles_with,
    with_measure,
    with_roles,
)

RAIN_METRIC = "Hourly_Rainfall_mm"
GENERAL_STATION = "General"


@dataclass(frozen=True)
class FillSettings:
    """Parameters shared by the carry-and-median fills."""

    default_lat: float = 20.0
    default_lon: float = 78.0
    block_lines: int = DEFAULT_BLOCK_LINES
    backward_scope: str = "dataset"


def feed_plan(
    feed_files: DataFrame,
    roles: tuple[Role, ...],
    metrics: MetricProfile,
    routes: tuple[str, ...] | None = None,
    min_bytes: int = MIN_BYTES,
    required: tuple[str, ...] = ("time",),
    rainfall_only: bool = False,
) -> DataFrame:
    """One row per station feed file with its roles, metric and status.

    status: ``skipped`` under ``min_bytes`` or when the profile finds no
    measure; ``failed`` when a ``required`` role (or place column such as
    ``tehsil``) is absent from the header; otherwise ``cleaned``.
    """
    files = station_feed_files(feed_files)
    if rainfall_only:
        files = files.where(is_rainfall_name(F.col("file_name")))
    if routes is not None:
        files = files.where(route(F.col("file_name")).isin(*routes))
    files = with_measure(with_roles(files, roles), metrics)
    files = files.withColumns({f"has_{c.lower()}": F.array_contains(F.col("header_clean"), c) for c in PLACE_COLUMNS})
    missing = F.lit(False)
    for r in required:
        missing = missing | (~F.col(f"has_{r}") if r in PLACE_KEYS else F.col(f"{r}_pos").isNull())
    status = (
        F.when(F.col("size_bytes") < min_bytes, "skipped")
        .when(F.col("metric").isNull(), "skipped")
        .when(missing, "failed")
        .otherwise("cleaned")
    )
    # The plan is one small row per file, read several times (role names,
    # broadcast, audit); a checkpoint keeps it from being re-derived each time.
    return cut_lineage(files.withColumn("status", status))


PLACE_COLUMNS = ("Tehsil", "Block", "River", "Basin")
PLACE_KEYS = tuple(c.lower() for c in PLACE_COLUMNS)


def _plan_columns(plan: DataFrame, extra: list[str]) -> DataFrame:
    keep = ["file_name", "metric", "measure_column", *[c for c in plan.columns if c.endswith("_col") or c.startswith("has_")], *extra]
    return plan.select(*dict.fromkeys(keep))


def _coordinates_when_missing_lat(kept: DataFrame, centres: DataFrame | None, fs: FillSettings) -> DataFrame:
    """District centre then median per axis, only in files with a missing latitude.

    Eligibility and both medians come from one per-file aggregate; the
    medians are taken over the centre-filled values, each line counting once.
    """
    if centres is not None:
        kept = attach_district_centre(kept, centres)
        lat_d = F.coalesce(F.col("lat"), F.col("centre_lat"))
        lon_d = F.coalesce(F.col("lon"), F.col("centre_lon"))
    else:
        lat_d, lon_d = F.col("lat"), F.col("lon")
    kept = kept.withColumn("_lat_d", lat_d).withColumn("_lon_d", lon_d)
    # One row per file, joined wherever the lines are read.
    stats = cut_lineage(
        kept.groupBy("file_name").agg(
            F.max(F.col("lat").isNull()).alias("_eligible"),
            F.median("_lat_d").alias("_med_lat"),
            F.median("_lon_d").alias("_med_lon"),
        )
    )
    j = kept.join(stats, "file_name", "left")
    el = F.coalesce(F.col("_eligible"), F.lit(False))
    new_lat = F.when(el, F.coalesce(F.col("_lat_d"), F.col("_med_lat"), F.lit(fs.default_lat))).otherwise(F.col("lat"))
    new_lon = F.when(el, F.coalesce(F.col("_lon_d"), F.col("_med_lon"), F.lit(fs.default_lon))).otherwise(F.col("lon"))
    drop = ["_lat_d", "_lon_d", "_eligible", "_med_lat", "_med_lon"] + (["centre_lat", "centre_lon"] if centres is not None else [])
    return j.withColumn("lat", new_lat).withColumn("lon", new_lon).drop(*drop)


def _coordinates_always(kept: DataFrame, fs: FillSettings) -> DataFrame:
    """Median per axis over the file's kept lines, then the default."""
    # One row per file, joined wherever the lines are read.
    med = cut_lineage(kept.groupBy("file_name").agg(F.median("lat").alias("_med_lat"), F.median("lon").alias("_med_lon")))
    return (
        kept.join(med, "file_name", "left")
        .withColumn("lat", F.coalesce(F.col("lat"), F.col("_med_lat"), F.lit(fs.default_lat)))
        .withColumn("lon", F.coalesce(F.col("lon"), F.col("_med_lon"), F.lit(fs.default_lon)))
        .drop("_med_lat", "_med_lon")
    )


def carry_and_median(kept: DataFrame, fs: FillSettings, value: str = "v", out: str = "value", among: Column | None = None) -> DataFrame:
    """Forward fill per (file, station), backward fill per file, file median, then 0.

    ``kept`` has one line per ``DEDUP_KEYS``.  The fills sort and write only
    the keys and readings of its lines; the other columns meet the result where
    a reading is missing.  Each fill reads its input twice (running window and
    block edges), so the result of each step is checkpointed.  ``among`` picks
    the lines to fill from, where the others have all their readings.
    """
    readings = (kept if among is None else kept.where(among)).select(*DEDUP_KEYS, "line_no", value)
    ff = cut_lineage(forward_fill(readings, value, "_ff", ["file_name", "station_clean"], block_lines=fs.block_lines))
    scope = ["file_name"] if fs.backward_scope == "dataset" else ["file_name", "station_clean"]
    bf = cut_lineage(backward_fill(ff, "_ff", "_bf", scope, block_lines=fs.block_lines))
    med = bf.groupBy("file_name").agg(F.median("_bf").alias("_md"))
    gaps = bf.where(F.col(value).isNull()).join(med, "file_name", "left")
    gaps = gaps.select(*DEDUP_KEYS, F.coalesce(F.col("_bf"), F.col("_md"), F.lit(0.0)).alias(out))
    known = kept.where(F.col(value).isNotNull()).withColumn(out, F.col(value))
    return known.unionByName(join_null_safe(kept.where(F.col(value).isNull()), gaps, DEDUP_KEYS))


WORKING_COLUMNS = (
    "file_name",
    "line_no",
    "station_clean",
    "state",
    "district",
    "tehsil",
    "block",
    "river",
    "basin",
    "acquisition_time",
    "lat",
    "lon",
    "v",
    "metric",
    "station_col",
    "has_tehsil",
    "has_block",
    "has_river",
    "has_basin",
)


def working(lines: DataFrame) -> DataFrame:
    """Only the columns the cleaners use, so lineage cuts write no raw baggage."""
    return lines.select(*[c for c in WORKING_COLUMNS if c in lines.columns])


def _dedup(lines: DataFrame, has_station: Column) -> DataFrame:
    """Keep the first line per (file, clean station, time); files without a station keep all."""
    keyed = lines.withColumn("_station_key", F.when(has_station, F.col("station_clean"))).withColumn(
        "_solo", F.when(~has_station, F.col("line_no"))
    )
    return keep_first(keyed, ["file_name", "_station_key", "acquisition_time", "_solo"]).drop("_station_key", "_solo")


@dataclass(frozen=True)
class FirstLines:
    """Lines of a cleaner's files, parsed once for the cleaner and for its audit.

    ``plan`` is the cleaner's feed plan.  ``lines`` holds the first line per key
    and time, and every line without a time, which only the audit counts.
    """

    plan: DataFrame
    lines: DataFrame

    def written(self) -> FirstLines:
        """The same lines as a table of their own, for several readers."""
        return FirstLines(self.plan, cut_lineage(self.lines))

    def dated(self) -> DataFrame:
        """The lines that the cleaner keeps."""
        return self.lines.where(F.col("acquisition_time").isNotNull())


def _first_or_undated(lines: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The first line per file, time and ``keys``, and every line without a time."""
    undated = F.col("acquisition_time").isNull()
    # Lines without a time are dealt out by their number, so they don't all meet in one task.
    keys = keys | {"_undated": F.when(undated, F.col("line_no"))}
    return keep_first(lines.withColumns(keys), ["file_name", "acquisition_time", *keys], always=undated).drop(*keys)


def _first_lines(plan: DataFrame, feed_rows: DataFrame, general_station: bool) -> FirstLines:
    """Lines of a cleaner keyed by clean station; with ``general_station``, files without one lose no line."""
    lines = derive(bind_lines(feed_rows, _plan_columns(plan.where(F.col("status") == "cleaned"), [])))
    keys = {"_station": F.col("station_clean")}
    if general_station:
        has_station = F.col("station_col").isNotNull()
        keys = {"_station": F.when(has_station, F.col("station_clean")), "_solo": F.when(~has_station, F.col("line_no"))}
    return FirstLines(plan, working(_first_or_undated(lines, keys))).written()


# ---------------------------------------------------------------- master cleaner

MASTER_ROLES = roles_with(station_keywords=("station",))


def master_plan(feed_files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Feed plan of the master cleaner (every station feed, master metric rules)."""
    return feed_plan(feed_files, MASTER_ROLES, MASTER_METRICS, None, min_bytes)


def clean_telemetry(
    feed_files: DataFrame,
    feed_rows: DataFrame,
    district_centres: DataFrame,
    fs: FillSettings = FillSettings(),
) -> DataFrame:
    """Canonical observations of every station feed the master cleaner accepts.

    Lines with a bad time go; the first line per (file, clean station, time)
    stays (files without a station column are one ``General`` station and
    lose no line to dedup).  Coordinates are repaired only in files that miss
    a latitude: district centre, then the file median, then (20, 78).
    Rainfall is clipped to [0, 400] and a gap becomes 0; other measures are
    carried forward per station, backward per file, then take the file median
    and finally 0.  Coordinates are rounded to 6 places, values to 3.
    """
    plan = master_plan(feed_files).where(F.col("status") == "cleaned")
    plan = _plan_columns(plan, [])
    lines = derive(bind_lines(feed_rows, plan))
    lines = lines.where(F.col("acquisition_time").isNotNull())
    has_station = F.col("station_col").isNotNull()
    kept = cut_lineage(working(_dedup(lines, has_station)))
    kept = kept.withColumn("station", F.when(has_station, F.col("station_clean")).otherwise(F.lit(GENERAL_STATION)))
    kept = _coordinates_when_missing_lat(kept, district_centres, fs)

    rain = F.col("metric") == RAIN_METRIC
    constant = F.when(rain, F.coalesce(clip(F.col("v")), F.lit(0.0))).when(~has_station, F.coalesce(F.col("v"), F.lit(0.0)))
    filled = carry_and_median(kept.withColumn("v", constant.otherwise(F.col("v"))), fs, among=~rain & has_station)

    out = canonical_text(filled).withColumn("latitude", round_half_even(F.col("lat"), 6)).withColumn(
        "longitude", round_half_even(F.col("lon"), 6)
    ).withColumn("value", round_half_even(F.col("value"), 3))
    return canonical_schema_select(out)


AUDIT_COUNTS = ("rows_before", "invalid_times", "duplicates_removed", "rows_after", "missing_lat", "missing_value")


def _audit(plan: DataFrame, lines: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Status and counts per file of ``plan``, over the bound ``lines`` of its cleaned files.

    The cleaner keeps the first line per file, time and ``keys``.
    ``invalid_times`` fail to parse, ``duplicates_removed`` repeat an earlier
    line's keys, ``rows_after`` survive; ``missing_lat`` and
    ``missing_value`` are kept lines with no latitude or reading.  Counts are
    null for skipped and failed files, and
    ``rows_before = rows_after + invalid_times + duplicates_removed``.
    """
    lines = lines.select(
        "file_name",
        "line_no",
        "acquisition_time",
        to_number(F.col("latitude")).isNull().alias("_lat_null"),
        to_number(F.col("reading")).isNull().alias("_v_null"),
        *[expr.alias(name) for name, expr in keys.items()],
    )
    # One aggregate serves all counts: lines without a time form groups of their own.
    groups = lines.groupBy("file_name", "acquisition_time", *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("_lat_null", "line_no").alias("_lat_null"),
        F.min_by("_v_null", "line_no").alias("_v_null"),
    )
    timed = F.col("acquisition_time").isNotNull()
    counts = groups.groupBy("file_name").agg(
        F.sum("_n").alias("rows_before"),
        F.sum(F.when(timed, 0).otherwise(F.col("_n"))).alias("invalid_times"),
        F.sum(F.when(timed, F.col("_n") - 1).otherwise(0)).alias("duplicates_removed"),
        F.count_if(timed).alias("rows_after"),
        F.count_if(timed & F.col("_lat_null")).alias("missing_lat"),
        F.count_if(timed & F.col("_v_null")).alias("missing_value"),
    )
    out = plan.select("file_name", "metric", "status").join(counts, "file_name", "left")
    cleaned = F.col("status") == "cleaned"
    filled = [F.when(cleaned, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in AUDIT_COUNTS]
    return out.select("file_name", "metric", *filled, "status")


def cleaning_audit(feed_files: DataFrame, feed_rows: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Per station feed: what the master cleaner removed and repaired, and its status (see ``_audit``)."""
    plan = master_plan(feed_files, min_bytes)
    lines = derive(bind_lines(feed_rows, _plan_columns(plan.where(F.col("status") == "cleaned"), [])))
    has_station = F.col("station_col").isNotNull()
    keys = {"_station": F.when(has_station, F.col("station_clean")), "_solo": F.when(~has_station, F.col("line_no"))}
    return _audit(plan, lines, keys)


def audit_first_lines(first: FirstLines, line_counts: DataFrame) -> DataFrame:
    """Per file of a cleaner: what it removed and repaired, and its status, as ``_audit`` gives them.

    ``line_counts`` has each file's number of ``lines``.  All else is counted on
    the lines that the cleaner starts from, so no line is parsed again.
    """
    dated = F.col("acquisition_time").isNotNull()
    counts = first.lines.groupBy("file_name").agg(
        F.count_if(~dated).alias("invalid_times"),
        F.count_if(dated).alias("rows_after"),
        F.count_if(dated & F.col("lat").isNull()).alias("missing_lat"),
        F.count_if(dated & F.col("v").isNull()).alias("missing_value"),
    )
    cleaned = F.col("status") == "cleaned"
    before = first.plan.where(cleaned).join(line_counts, "file_name").groupBy("file_name").agg(F.sum("lines").alias("rows_before"))
    out = first.plan.select("file_name", "metric", "status").join(before, "file_name", "left").join(counts, "file_name", "left")
    out = out.withColumn("duplicates_removed", F.col("rows_before") - F.col("invalid_times") - F.col("rows_after"))
    filled = [F.when(cleaned, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in AUDIT_COUNTS]
    return out.select("file_name", "metric", *filled, "status")


def _canonical_place_text(lines: DataFrame, dash_when_absent: bool) -> DataFrame:
    """State/district cleaned; place columns '-' when null, or null when absent from the header."""
    out = lines.withColumn("state", clean_state(F.col("state"))).withColumn("district", clean_district(F.col("district")))
    for c in PLACE_KEYS:
        dashed = F.coalesce(F.col(c), F.lit("-"))
        out = out.withColumn(c, dashed if dash_when_absent else F.when(F.col(f"has_{c}"), dashed))
    return out


# ---------------------------------------------------------------- rainfall with IDW

def rainfall_plan(feed_files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Feed plan of the rainfall cleaner: files named rainfall with a rainfall column."""
    return feed_plan(feed_files, DEFAULT_ROLES, RAINFALL_METRICS, None, min_bytes, ("time",), rainfall_only=True)


def rainfall_lines(feed_files: DataFrame, feed_rows: DataFrame) -> FirstLines:
    """The lines that ``clean_rainfall_idw`` starts from."""
    return _first_lines(rainfall_plan(feed_files), feed_rows, False)


def clean_rainfall_idw(
    feed_files: DataFrame,
    feed_rows: DataFrame,
    district_centres: DataFrame,
    fs: FillSettings = FillSettings(),
    k: int = 3,
    eps: float = 1e-5,
    min_known: int = 11,
    first: FirstLines | None = None,
) -> DataFrame:
    """Rainfall observations whose gaps are filled from the nearest gauges by IDW.

    Kept lines (first per clean station and time) get their coordinates
    repaired as in the master cleaner, readings are clipped to [0, 400], and
    a missing reading takes the inverse-distance-weighted mean of the ``k``
    nearest known lines of the same file (0 when the file has fewer than
    ``min_known`` known lines or the line has no position).  No rounding.
    ``first`` gives the lines where they have been read before.
    """
    kept = (first or rainfall_lines(feed_files, feed_rows)).dated()
    kept = _coordinates_when_missing_lat(kept, district_centres, fs).withColumn("vc", clip(F.col("v")))
    kept = cut_lineage(kept.withColumn("station", F.col("station_clean")))
    est = location_estimates(kept, ["file_name"], value="vc", k=k, eps=eps, min_known=min_known)
    out = kept.join(est, ["file_name", "lat", "lon"], "left")
    out = out.withColumn("value", F.coalesce(F.col("vc"), F.col("estimate"), F.lit(0.0)))
    out = _canonical_place_text(out, True).withColumn("latitude", F.col("lat")).withColumn("longitude", F.col("lon"))
    return canonical_schema_select(out.withColumn("metric", F.lit(RAIN_METRIC)))


# ---------------------------------------------------------------- hydrology

HYDROLOGY_REQUIRED = ("station", "state", "district", "tehsil", "block", "river", "basin", "time")


def hydrology_plan(feed_files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Feed plan of the hydrology cleaner: discharge, storage and level feeds."""
    return feed_plan(feed_files, DEFAULT_ROLES, HYDROLOGY_METRICS, ("hydrology",), min_bytes, HYDROLOGY_REQUIRED)


def hydrology_lines(feed_files: DataFrame, feed_rows: DataFrame) -> FirstLines:
    """The lines that ``clean_hydrology`` starts from."""
    return _first_lines(hydrology_plan(feed_files), feed_rows, False)


def clean_hydrology(
    feed_files: DataFrame, feed_rows: DataFrame, fs: FillSettings = FillSettings(18.0, 79.0), first: FirstLines | None = None
) -> DataFrame:
    """Discharge, storage and level observations with carry and median fills.

    The metric is the first rule (discharge, storage, water level) matching
    any header column; files with none are skipped and files missing a
    station, place or time column fail.  Coordinates always take the file
    median, then (18, 79); values are carried forward per station, backward
    per file, then take the file median and finally 0.  No rounding.
    ``first`` gives the lines where they have been read before.
    """
    kept = (first or hydrology_lines(feed_files, feed_rows)).dated()
    kept = _coordinates_always(kept, fs).withColumn("station", F.col("station_clean"))
    out = carry_and_median(kept, fs)
    out = _canonical_place_text(out, True).withColumn("latitude", F.col("lat")).withColumn("longitude", F.col("lon"))
    return canonical_schema_select(out)


# ---------------------------------------------------------------- climate

def climate_plan(feed_files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Feed plan of the climate cleaners: humidity, temperature, groundwater, sediment."""
    plan = feed_plan(feed_files, DEFAULT_ROLES, CLIMATE_METRICS, ("climate",), min_bytes, ("time",))
    return with_measure(plan, LEAN_COLUMN_METRICS, prefix="lean_measure").withColumn("metric", F.col("metric"))


def climate_lines(feed_files: DataFrame, feed_rows: DataFrame) -> FirstLines:
    """The lines that ``clean_climate`` starts from."""
    return _first_lines(climate_plan(feed_files), feed_rows, True)


def clean_climate(
    feed_files: DataFrame, feed_rows: DataFrame, fs: FillSettings = FillSettings(), first: FirstLines | None = None
) -> DataFrame:
    """Climate observations: carry and median fills, rain not clipped, no rounding.

    The station role also accepts a ``site`` column.  Files without a
    station keep every line and take the file median, then 0.  Place
    columns absent from the header stay null.  Coordinates take the file
    median, then (20, 78); an absent axis takes its default.
    ``first`` gives the lines where they have been read before.
    """
    has_station = F.col("station_col").isNotNull()
    kept = (first or climate_lines(feed_files, feed_rows)).dated()
    kept = _coordinates_always(kept, fs).withColumn("station", F.col("station_clean"))
    with_st = carry_and_median(kept.where(has_station), fs)
    no_st = kept.where(~has_station)
    med = no_st.groupBy("file_name").agg(F.median("v").alias("_md"))
    no_st = no_st.join(med, "file_name", "left").withColumn("value", F.coalesce(F.col("v"), F.col("_md"), F.lit(0.0))).drop("_md")
    filled = with_st.unionByName(no_st.select(*with_st.columns))
    out = _canonical_place_text(filled, False).withColumn("latitude", F.col("lat")).withColumn("longitude", F.col("lon"))
    return canonical_schema_select(out)


LEAN_COLUMNS = ["file_name", "line_no", "station", "state", "district", "latitude", "longitude", "acquisition_time", "metric", "value"]


def lean_lines(feed_files: DataFrame, feed_rows: DataFrame) -> FirstLines:
    """The lines that ``clean_climate_lean`` starts from, bound to the lean measure column, text as delivered."""
    whole = climate_plan(feed_files)
    plan = whole.where(F.col("status") == "cleaned")
    roles = [c for c in plan.columns if c.endswith("_col") and c != "measure_col"]
    plan = plan.select("file_name", "metric", F.col("lean_measure_column").alias("measure_column"), *roles)
    plan = plan.withColumnRenamed("lean_measure_col", "measure_col")
    lines = bind_lines(feed_rows, plan).withColumn("acquisition_time", parse_day_first(F.col("acq_time")))
    numbers = {name: to_number(F.col(text)) for name, text in (("lat", "latitude"), ("lon", "longitude"), ("v", "reading"))}
    kept = _first_or_undated(lines, {"_station": F.col("station")}).withColumns(numbers)
    return FirstLines(whole, kept.select("file_name", "line_no", "station", "state", "district", "acquisition_time", "metric", *numbers))


def clean_climate_lean(
    feed_files: DataFrame, feed_rows: DataFrame, default_lat: float = 20.0, default_lon: float = 78.0, first: FirstLines | None = None
) -> DataFrame:
    """Seven-column climate observations filled with constants only.

    No text cleaning: station, state and district are shown as delivered.
    Lines with no parsed time go; the first line per (file, raw station,
    time) stays over the whole file.  Missing coordinates become
    (20, 78) and missing values 0.  The measure column is re-picked without
    the bare 'level' and 'rh' keywords; the metric keeps the climate name.
    ``first`` gives the lines where they have been read before.
    """
    kept = (first or lean_lines(feed_files, feed_rows)).dated()
    out = kept.select(
        "file_name",
        F.col("line_no").cast("bigint"),
        "station",
        "state",
        "district",
        F.coalesce(F.col("lat"), F.lit(default_lat)).alias("latitude"),
        F.coalesce(F.col("lon"), F.lit(default_lon)).alias("longitude"),
        F.col("acquisition_time").cast("timestamp_ntz"),
        "metric",
        F.coalesce(F.col("v"), F.lit(0.0)).alias("value"),
    )
    return out.select(*LEAN_COLUMNS)


# ---------------------------------------------------------------- reservoir logs

RESERVOIR_METRIC = "Reservoir_Water_Level_ft"


def clean_reservoir_log(
    reservoir_log: DataFrame,
    state: str = "Karnataka",
    latitude: float = 15.3173,
    longitude: float = 75.7139,
    default_station: str = "Reservoir",
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """Manual reservoir level logs as canonical observations in feet.

    The station is the reservoir name (``Reservoir`` when blank), the time
    the day-first monitoring date; undated lines go and the first line per
    (file, station, date) stays.  Levels are carried forward per reservoir,
    backward per file, then 0.  State, district and position are the
    constants of the Karnataka log.  No text cleaning and no median.
    """
    lines = reservoir_log.select(
        "file_name",
        "line_no",
        F.coalesce(F.col("reservoir_name"), F.lit(default_station)).alias("station"),
        parse_day_first(F.col("monitoring_date")).alias("acquisition_time"),
        to_number(F.col("level_ft")).alias("v"),
        F.coalesce(F.col("river"), F.lit("-")).alias("river"),
        F.coalesce(F.col("basin"), F.lit("-")).alias("basin"),
    ).where(F.col("acquisition_time").isNotNull())
    kept = cut_lineage(keep_first(lines, ["file_name", "station", "acquisition_time"]))
    ff = cut_lineage(forward_fill(kept, "v", "_ff", ["file_name", "station"], block_lines=block_lines))
    bf = backward_fill(ff, "_ff", "_bf", ["file_name"], block_lines=block_lines)
    out = bf.select(
        "file_name",
        "line_no",
        "station",
        F.lit(state).alias("state"),
        F.lit(state).alias("district"),
        F.lit("-").alias("tehsil"),
        F.lit("-").alias("block"),
        "river",
        "basin",
        round_half_even(F.lit(latitude), 6).alias("latitude"),
        round_half_even(F.lit(longitude), 6).alias("longitude"),
        "acquisition_time",
        F.lit(RESERVOIR_METRIC).alias("metric"),
        round_half_even(F.coalesce(F.col("_bf"), F.lit(0.0)), 3).alias("value"),
    )
    return canonical_schema_select(out)


def reservoir_audit(feed_files: DataFrame, reservoir_log: DataFrame, default_station: str = "Reservoir", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Per reservoir log: what ``clean_reservoir_log`` removed and filled, and its status; logs have no latitude."""
    files = feed_files.where(F.col("header").isNotNull() & ~is_copy_or_lock(F.col("file_name")))
    files = with_roles(files.where(route(F.col("file_name")) == "reservoir"), DEFAULT_ROLES)
    status = F.when(F.col("size_bytes") < min_bytes, "skipped").when(F.col("time_pos").isNull(), "failed").otherwise("cleaned")
    plan = files.select("file_name", F.lit(RESERVOIR_METRIC).alias("metric"), status.alias("status"))
    lines = reservoir_log.select(
        "file_name",
        "line_no",
        F.coalesce(F.col("reservoir_name"), F.lit(default_station)).alias("station"),
        parse_day_first(F.col("monitoring_date")).alias("acquisition_time"),
        F.lit(None).cast("string").alias("latitude"),
        F.col("level_ft").alias("reading"),
    )
    return _audit(plan, lines, {"_station": F.col("station")}).withColumn("missing_lat", F.lit(None).cast("long"))
