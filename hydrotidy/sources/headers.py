"""Header analysis: clean names, column roles and the measure of each feed.

Headers live in the catalog as ``array<string>``.  Every rule here is a
higher-order array expression evaluated row by row on the catalog, so finding
roles and metrics costs one projection whatever the number of files, and no
header ever travels to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotidy.functions.text import clean_header_name

# Clean header name -> the line-table column that carries its values.  The
# measure of a station feed, wherever it stands, lands in ``reading``.
HEADER_COLUMNS = {
    "SlNo": "sl_no",
    "Station": "station",
    "Site Name": "station",
    "Site": "station",
    "Agency": "agency",
    "State LGD Code": "state_lgd_code",
    "State": "state",
    "District LGD Code": "district_lgd_code",
    "District": "district",
    "Tehsil": "tehsil",
    "Block": "block",
    "Village": "village",
    "River": "river",
    "Basin": "basin",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Is_DischargeDataAvailable": "discharge_flag",
    "Data Acquisition Time": "acq_time",
    "Date": "acq_time",
}

LINE_COLUMNS = (
    "sl_no",
    "station",
    "agency",
    "state_lgd_code",
    "state",
    "district_lgd_code",
    "district",
    "tehsil",
    "block",
    "village",
    "river",
    "basin",
    "latitude",
    "longitude",
    "discharge_flag",
    "acq_time",
    "reading",
)

# Cells of the header entries that no line column takes, in header order.
OTHER_CELLS = "other_cells"
OTHER_CELLS_TYPE = "array<struct<name:string,value:string>>"


@dataclass(frozen=True)
class Role:
    """A column role: an exact clean name, else the leftmost keyword match."""

    role: str
    exact: str | None
    keywords: tuple[str, ...]


DEFAULT_ROLES = (
    Role("station", "Station", ("station", "site")),
    Role("state", "State", ("state",)),
    Role("district", "District", ("district",)),
    Role("time", "Data Acquisition Time", ("time", "date")),
    Role("latitude", "Latitude", ("lat",)),
    Role("longitude", "Longitude", ("lon",)),
)


def roles_with(station_keywords: tuple[str, ...]) -> tuple[Role, ...]:
    """Default roles with another station keyword list."""
    return tuple(Role(r.role, r.exact, station_keywords) if r.role == "station" else r for r in DEFAULT_ROLES)


@dataclass(frozen=True)
class MetricRule:
    keywords: tuple[str, ...]
    metric: str


@dataclass(frozen=True)
class MetricProfile:
    """How a cleaner picks its measure.

    ``by_column``: the leftmost column matching any rule, named by the first
    rule it matches.  Otherwise by rule: the first rule matching any column.
    ``fallback``: metric name for the last column when nothing matches; None
    means the file has no measure and is skipped.
    """

    rules: tuple[MetricRule, ...]
    by_column: bool = True
    fallback: str | None = None
    exclude_prefix: str | None = "Is_"


MASTER_METRICS = MetricProfile(
    (
        MetricRule(("groundwater", "gwl"), "Groundwater_Level_m"),
        MetricRule(("rainfall",), "Hourly_Rainfall_mm"),
        MetricRule(("discharge",), "River_Discharge_m3sec"),
        MetricRule(("storage",), "Reservoir_Storage_mcm"),
        MetricRule(("water level", "rwl"), "Water_Level_m"),
    ),
    by_column=True,
    fallback="Metric_Value",
)

RAINFALL_METRICS = MetricProfile((MetricRule(("rainfall",), "Hourly_Rainfall_mm"),), by_column=True, fallback=None)

HYDROLOGY_METRICS = MetricProfile(
    (
        MetricRule(("discharge",), "River_Discharge_m3sec"),
        MetricRule(("storage",), "Reservoir_Storage_mcm"),
        MetricRule(("water level",), "Reservoir_Water_Level_m"),
    ),
    by_column=False,
    fallback=None,
)

CLIMATE_METRICS = MetricProfile(
    (
        MetricRule(("rainfall",), "Hourly_Rainfall_mm"),
        MetricRule(("discharge",), "River_Discharge_m3sec"),
        MetricRule(("water level", "rwl", "level"), "Water_Level_m"),
        MetricRule(("humid", "rh"), "Relative_Humidity_pct"),
        MetricRule(("temp",), "Temperature_C"),
        MetricRule(("gwl",), "Groundwater_Level_m"),
    ),
    by_column=True,
    fallback="Telemetry_Metric",
)

# The lean climate cleaner re-picks its measure column without the bare
# 'level' and 'rh' keywords; the metric name still comes from CLIMATE_METRICS.
LEAN_COLUMN_METRICS = MetricProfile(
    (
        MetricRule(("rainfall",), "Hourly_Rainfall_mm"),
        MetricRule(("discharge",), "River_Discharge_m3sec"),
        MetricRule(("water level", "rwl"), "Water_Level_m"),
        MetricRule(("humid",), "Relative_Humidity_pct"),
        MetricRule(("temp",), "Temperature_C"),
        MetricRule(("gwl",), "Groundwater_Level_m"),
    ),
    by_column=True,
    fallback="Telemetry_Metric",
)


def clean_names(header: Column) -> Column:
    """array<string> of clean header names."""
    return F.transform(header, clean_header_name)


def line_columns(header: Column) -> Column:
    """array<string>: the line-table column behind each header position, null where there is none."""
    return _columns_of(clean_names(header))


def _columns_of(names: Column) -> Column:
    mapping = F.create_map(*[x for k, v in HEADER_COLUMNS.items() for x in (F.lit(k), F.lit(v))])
    measure = measure_struct(names, MASTER_METRICS)["position"]
    return F.transform(names, lambda x, i: F.when(i + 1 == measure, F.lit("reading")).otherwise(F.try_element_at(mapping, x)))


def other_positions(columns: list[str | None]) -> list[int]:
    """Header positions (from 0) kept in ``other_cells``: no line column, or one that an earlier position took."""
    return [i for i, c in enumerate(columns) if c is None or c in columns[:i]]


def normalize_headers(feed_files: DataFrame) -> DataFrame:
    """One row per (file, position): the raw header entry and its clean name."""
    return feed_files.where(F.col("header").isNotNull()).select(
        "file_name", F.posexplode("header").alias("pos0", "raw_name")
    ).select(
        "file_name",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "raw_name",
        clean_header_name(F.col("raw_name")).alias("clean_name"),
    )


def _contains_any(x: Column, keywords: tuple[str, ...]) -> Column:
    low = F.lower(x)
    cond = F.lit(False)
    for k in keywords:
        cond = cond | low.contains(k)
    return cond


def role_position(names: Column, role: Role) -> Column:
    """1-based position of a role's column in the clean names, or null."""
    exact = F.array_position(names, role.exact) if role.exact else F.lit(0)
    keyword = F.array_min(F.transform(names, lambda x, i: F.when(_contains_any(x, role.keywords), i + 1)))
    return F.when(exact > 0, exact.cast("int")).otherwise(keyword.cast("int"))


def with_header_arrays(feed_files: DataFrame) -> DataFrame:
    """Add ``header_clean`` and ``header_cols`` once, so later rules reference columns.

    Rules that re-derive the clean names inline would repeat the same
    nested array expression in every role and metric; computing them once
    keeps the plan small and the optimizer fast.
    """
    out = feed_files
    if "header_clean" not in out.columns:
        out = out.withColumn("header_clean", clean_names(F.col("header")))
    if "header_cols" not in out.columns:
        out = out.withColumn("header_cols", _columns_of(F.col("header_clean")))
    return out


def with_roles(feed_files: DataFrame, roles: tuple[Role, ...] = DEFAULT_ROLES) -> DataFrame:
    """Add ``<role>_pos``, ``<role>_name`` and ``<role>_col`` for every role."""
    out = with_header_arrays(feed_files)
    names = F.col("header_clean")
    cols = F.col("header_cols")
    adds = {}
    for r in roles:
        pos = role_position(names, r)
        adds[f"{r.role}_pos"] = pos
    out = out.withColumns(adds)
    adds = {}
    for r in roles:
        adds[f"{r.role}_name"] = F.try_element_at(names, F.col(f"{r.role}_pos"))
        adds[f"{r.role}_col"] = F.try_element_at(cols, F.col(f"{r.role}_pos"))
    return out.withColumns(adds)


def resolve_roles(feed_files: DataFrame, roles: tuple[Role, ...] = DEFAULT_ROLES) -> DataFrame:
    """One row per (file, role) with the clean name and position of its column."""
    wide = with_roles(feed_files.where(F.col("header").isNotNull()), roles)
    entries = F.array(
        *[
            F.struct(F.lit(r.role).alias("role"), F.col(f"{r.role}_name").alias("column_name"), F.col(f"{r.role}_pos").alias("position"))
            for r in roles
        ]
    )
    return wide.select("file_name", F.inline(entries))


def _rule_metric(x: Column, profile: MetricProfile) -> Column:
    expr = None
    for rule in profile.rules:
        cond = _contains_any(x, rule.keywords)
        expr = F.when(cond, F.lit(rule.metric)) if expr is None else expr.when(cond, F.lit(rule.metric))
    if profile.exclude_prefix:
        return F.when(~x.startswith(profile.exclude_prefix), expr)
    return expr


def _rule_position(rule: MetricRule, exclude_prefix: str | None):
    """Lambda for ``transform``: the 1-based position when the name matches ``rule``."""

    def position(x: Column, i: Column) -> Column:
        cond = _contains_any(x, rule.keywords)
        if exclude_prefix:
            cond = cond & ~x.startswith(exclude_prefix)
        return F.when(cond, i + 1)

    return position


def measure_struct(names: Column, profile: MetricProfile) -> Column:
    """struct(position, name, metric) of the measure column among clean ``names``, or null."""
    if profile.by_column:
        tagged = F.transform(
            names, lambda x, i: F.struct((i + 1).cast("int").alias("position"), x.alias("name"), _rule_metric(x, profile).alias("metric"))
        )
        found = F.try_element_at(F.filter(tagged, lambda s: s["metric"].isNotNull()), F.lit(1))
    else:
        found = None
        for rule in profile.rules:
            pos = F.array_min(F.transform(names, _rule_position(rule, profile.exclude_prefix))).cast("int")
            hit = F.when(
                pos.isNotNull(),
                F.struct(pos.alias("position"), F.try_element_at(names, pos).alias("name"), F.lit(rule.metric).alias("metric")),
            )
            found = hit if found is None else F.coalesce(found, hit)
    if profile.fallback is not None:
        n = F.size(names)
        last = F.struct(n.cast("int").alias("position"), F.try_element_at(names, n).alias("name"), F.lit(profile.fallback).alias("metric"))
        found = F.coalesce(found, last)
    return found


def with_measure(feed_files: DataFrame, profile: MetricProfile, prefix: str = "measure") -> DataFrame:
    """Add ``metric``, ``<prefix>_column`` (clean name) and ``<prefix>_col`` (line column)."""
    out = with_header_arrays(feed_files).withColumn("_m", measure_struct(F.col("header_clean"), profile))
    return out.withColumns(
        {
            "metric": F.col("_m.metric"),
            f"{prefix}_column": F.col("_m.name"),
            f"{prefix}_col": F.try_element_at(F.col("header_cols"), F.col("_m.position")),
        }
    ).drop("_m")


def detect_metric(feed_files: DataFrame, profile: MetricProfile = MASTER_METRICS) -> DataFrame:
    """One row per station feed: its measure column and canonical metric name."""
    return with_measure(feed_files.where(F.col("header").isNotNull()), profile).select(
        "file_name", "measure_column", "metric"
    )
