"""The raw-file catalog: families, gating and routing by file name.

All rules are Column expressions over ``feed_files`` (one row per file), so a
catalog of any size is classified in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name prefixes of station series feeds other than rainfall (which is matched
# anywhere in the name).
STATION_PREFIXES = (
    "rwl_",
    "river_discharge_",
    "reservoir_storage_",
    "gwl_",
    "humidity_",
    "temperature_",
    "suspended_sediments_",
)

# The five boundary archives, by exact lower-cased name.
BOUNDARY_ARCHIVES = (
    "basin_cwc_shp.zip",
    "district_nwic_geojson.zip",
    "state_nwic_shp.zip",
    "subdistrict_nwic_shp.zip",
    "inter_basin_transfer_link_shp.zip",
)

MIN_BYTES = 300
COPY_MARK = "(1)"


def _any_prefix(low: Column, prefixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | low.startswith(p)
    return cond


def is_copy_or_lock(name: Column) -> Column:
    """Re-downloaded copies ``... (1).csv`` and dot-files such as lock files."""
    return name.startswith(".") | name.contains(COPY_MARK)


def is_station_series_name(name: Column) -> Column:
    """Station series feed by name, copies included; rainfall matches anywhere."""
    low = F.lower(name)
    return low.contains("rainfall") | _any_prefix(low, STATION_PREFIXES)


def is_station_feed_name(name: Column) -> Column:
    """Station series feed by name, copies excluded."""
    return is_station_series_name(name) & ~name.contains(COPY_MARK)


def is_rainfall_name(name: Column) -> Column:
    return F.lower(name).contains("rainfall")


def station_feed_files(feed_files: DataFrame) -> DataFrame:
    """Catalog rows of station feeds: a header, a station name, no copy or dot-file."""
    name = F.col("file_name")
    return feed_files.where(F.col("header").isNotNull() & is_station_feed_name(name) & ~is_copy_or_lock(name))


def station_feed_headers(feed_files: DataFrame) -> DataFrame:
    """Catalog rows of every station feed with a header, re-downloaded copies included.

    Header analysis describes each file as delivered; which files a cleaner
    then reads is decided separately.
    """
    return feed_files.where(F.col("header").isNotNull() & is_station_series_name(F.col("file_name")))


def rainfall_files(feed_files: DataFrame) -> DataFrame:
    """Catalog rows of rainfall feeds (header present, not a copy or dot-file)."""
    name = F.col("file_name")
    return feed_files.where(F.col("header").isNotNull() & is_rainfall_name(name) & ~is_copy_or_lock(name))


def family(name: Column) -> Column:
    """Family of a raw file by its lower-cased name; first rule wins."""
    low = F.lower(name)
    return (
        F.when(low.contains("karnataka_man_reservoir"), "reservoir_log")
        .when(low.contains("rainfall"), "rainfall")
        .when(low.startswith("swq_"), "water_quality")
        .when(low.startswith("river_velocity_discharge_"), "velocity")
        .when(low.startswith("rwl_"), "river_level")
        .when(low.startswith("dwa_"), "waterbody_atlas")
        .when(low.startswith("wb_"), "wetland")
        .when(low.startswith("dam."), "dam")
        .when(low.isin(*BOUNDARY_ARCHIVES), "boundary")
        .otherwise("other")
    )


def route(name: Column) -> Column:
    """Cleaner that handles a CSV feed, by lower-cased name; first rule wins."""
    low = F.lower(name)
    return (
        F.when(low.contains("karnataka_man_reservoir"), "reservoir")
        .when(low.contains("rainfall"), "rainfall")
        .when(low.startswith("swq_"), "water_quality")
        .when(_any_prefix(low, ("river_discharge_", "reservoir_storage_", "rwl_")), "hydrology")
        .when(_any_prefix(low, ("humidity_", "temperature_", "gwl_", "suspended_sediments_")), "climate")
        .otherwise("generic")
    )


def file_catalog(
    feed_files: DataFrame,
    line_tables: list[DataFrame],
    min_bytes: int = MIN_BYTES,
) -> DataFrame:
    """Every raw file with its size, family and processing status.

    ``line_tables`` are the parsed line tables (station rows, reservoir logs,
    water-quality samples); a CSV with a header but no line in any of them is
    ``empty``.  Archives (null header) are never empty.
    """
    names = None
    for t in line_tables:
        part = t.select("file_name").distinct()
        names = part if names is None else names.unionByName(part)
    with_lines = names.distinct().withColumn("_has_lines", F.lit(True))
    name = F.col("file_name")
    status = (
        F.when(is_copy_or_lock(name), "ignored")
        .when(F.col("size_bytes") < min_bytes, "skipped")
        .when(F.col("header").isNotNull() & F.col("_has_lines").isNull(), "empty")
        .otherwise("processed")
    )
    return feed_files.join(with_lines, "file_name", "left").select(
        "file_name", "size_bytes", family(name).alias("family"), status.alias("status")
    )


def gate_files(feed_files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Files a cleaning run reads; copies and dot-files vanish, tiny files are flagged."""
    name = F.col("file_name")
    return feed_files.where(F.col("header").isNotNull() & ~is_copy_or_lock(name)).select(
        "file_name", "size_bytes", (F.col("size_bytes") < min_bytes).alias("skipped")
    )


def route_files(feed_files: DataFrame) -> DataFrame:
    """The cleaner for each CSV feed; dot-files are not routed."""
    name = F.col("file_name")
    return feed_files.where(F.col("header").isNotNull() & ~name.startswith(".")).select(
        "file_name", route(name).alias("route")
    )
