"""GIS attribute tables: water-body atlas, wetlands, dams, boundaries, point locations.

Archives are grouped by name, one archive per group is chosen by format
priority, and its records are merged, renamed, cleaned and deduplicated.
Results are long tables (one row per record and column), so archives with
different schemas share one Spark plan and a writer can still lay each group
out as its own wide table.  Deduplication groups records by their complete
value array with a hash aggregate, so repeated records collapse map-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotidy.functions.numbers import to_number
from hydrotidy.functions.text import sanitize_text, strip_ws, title_case
from hydrotidy.operators.records import (
    alias_name,
    archive_columns,
    merge_record_keys,
    merged_entries,
    order_columns,
    record_map,
    surviving_columns,
)
from hydrotidy.sources.catalog import BOUNDARY_ARCHIVES

# Water-body atlas attribute names (trimmed, lower-cased) and their canonical column names.
ATLAS_ALIASES = {
    "uuid": "UUID",
    "state": "State_Code",
    "stcode": "State_Census_Code",
    "state_name": "State_Name",
    "district": "District",
    "dtcode": "District_Code",
    "subdistric": "Subdistrict",
    "subdistrict": "Subdistrict",
    "sdcode": "Subdistrict_Code",
    "village": "Village",
    "vlcode": "Village_Code",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "river": "River",
    "basin": "Basin_Code",
    "basin_name": "River_Basin",
    "subbasin": "Subbasin_Code",
    "sub_basin": "Sub_Basin",
    "wshed": "Watershed_Code",
    "wb_type": "Waterbody_Type",
    "waterbody_type": "Waterbody_Category_Code",
    "ownership": "Ownership",
    "rural_urba": "Rural_Urban",
    "rural_urban": "Rural_Urban",
    "nearest_se": "Nearest_Settlement",
    "nearest_settlement_name": "Nearest_Settlement",
    "water_spre": "Water_Spread_Area",
    "water_spread_area": "Water_Spread_Area",
    "storage_ca": "Storage_Capacity",
    "storage_capacity": "Storage_Capacity",
    "gis_area": "GIS_Area_ha",
    "apr_22": "Water_Presence_Apr22",
    "nov_22": "Water_Presence_Nov22",
    "apr_23": "Water_Presence_Apr23",
    "nov_23": "Water_Presence_Nov23",
    "shape_leng": "Perimeter_Length_m",
    "shape_length": "Perimeter_Length_m",
    "shape_area": "Shape_Area_sqm",
    "ds_name": "Dataset_Name",
    "src_agency": "Source_Agency",
}

# Column order of the atlas tables: these first (when present), then the rest.
ATLAS_PREFERRED = (
    "Phase",
    "State_Name",
    "State_Code",
    "District",
    "Subdistrict",
    "Village",
    "UUID",
    "Latitude",
    "Longitude",
    "River_Basin",
    "Sub_Basin",
    "River",
    "Waterbody_Type",
    "GIS_Area_ha",
    "Shape_Area_sqm",
    "Perimeter_Length_m",
    "Water_Presence_Apr22",
    "Water_Presence_Nov22",
    "Water_Presence_Apr23",
    "Water_Presence_Nov23",
    "Nearest_Settlement",
    "Source_Agency",
)

ATLAS_NUMERIC = ("Latitude", "Longitude", "GIS_Area_ha", "Shape_Area_sqm", "Perimeter_Length_m")

# Wetland attribute names (trimmed, lower-cased) and their canonical column names.
WETLAND_ALIASES = {
    "uuid": "UUID",
    "wetcode": "Wetland_Code",
    "wetname": "Wetland_Name",
    "waterbody_name": "Waterbody_Name",
    "name": "Waterbody_Name",
    "state": "State_Code",
    "state_name": "State_Name",
    "district": "District",
    "subdistric": "Subdistrict",
    "subdistrict": "Subdistrict",
    "village": "Village",
    "lat": "Latitude",
    "latitude": "Latitude",
    "long": "Longitude",
    "longitude": "Longitude",
    "river": "River",
    "basin_name": "River_Basin",
    "sub_basin": "Sub_Basin",
    "level_i": "Level_I_Category",
    "level_ii": "Level_II_Category",
    "wb_type": "Waterbody_Type",
    "l4type": "Waterbody_Type",
    "waterbody_type": "Waterbody_Type",
    "aqveg": "Aquatic_Vegetation",
    "turbidity": "Turbidity",
    "area_ha": "Area_ha",
    "gis_area": "Area_ha",
    "water_spread_area": "Area_ha",
    "shape_leng": "Perimeter_Length_m",
    "shape_length": "Perimeter_Length_m",
    "shape_area": "Shape_Area_sqm",
    "ds_name": "Dataset_Name",
    "src_agency": "Source_Agency",
}

WETLAND_NUMERIC = ("Latitude", "Longitude", "Area_ha")

# Dam register attribute names (exact case) and their canonical column names.
DAM_ALIASES = {
    "PIC": "Dam_PIC_ID",
    "dm_name": "Dam_Name",
    "state": "State_Name",
    "district": "District",
    "river": "River",
    "incharge": "Managing_Agency",
    "ht_found": "Dam_Height_m",
    "cmp_year": "Completion_Year",
    "basin": "River_Basin",
    "mx_wt_lel": "Max_Water_Level_m",
    "frl": "Full_Reservoir_Level_m",
    "gs_st_cap": "Gross_Storage_Capacity_mcm",
    "ds_sp_cap": "Design_Spillway_Capacity",
    "dm_length": "Dam_Length_m",
    "dm_type": "Dam_Structure_Type",
    "purpose": "Primary_Purpose",
    "latitude": "Latitude",
    "longitude": "Longitude",
}

ATLAS_NAME = r"(?i)^(dwa_ph[12]_[a-z0-9_]+?)(_shp|_geojson)?\.(zip|kmz)$"
WETLAND_NAME = r"(?i)^(wb_[a-z0-9_]+?)(_shp)?\.(zip|kmz|kml)$"
DAM_FILES = ("dam.zip", "dam.kml")

# Format priority per family: lower-cased name suffixes, best first.
SOURCE_PRIORITY = {
    "atlas": ("_shp.zip", ".kmz"),
    "wetland": ("_shp.zip", ".kmz", ".kml"),
    "dam": (".zip", ".kml"),
}


# ------------------------------------------------------------------ grouping and choice of archive


def dataset_group(feed_files: DataFrame) -> DataFrame:
    """Lower-case group key and family of every atlas or wetland archive name."""
    name = F.col("file_name")
    atlas = F.lower(F.regexp_extract(name, ATLAS_NAME, 1))
    wet = F.lower(F.regexp_extract(name, WETLAND_NAME, 1))
    out = feed_files.select(
        "file_name",
        F.when(atlas != "", atlas).when(wet != "", wet).alias("group_key"),
        F.when(atlas != "", F.lit("atlas")).when(wet != "", F.lit("wetland")).alias("family"),
    )
    return out.where(F.col("group_key").isNotNull())


def phase_of(group_key: Column) -> Column:
    return F.when(group_key.contains("ph1"), F.lit("Phase 1")).otherwise(F.lit("Phase 2"))


def atlas_phase(feed_files: DataFrame) -> DataFrame:
    """Phase of every water-body atlas group."""
    groups = dataset_group(feed_files).where(F.col("family") == "atlas").select("group_key").distinct()
    return groups.select("group_key", phase_of(F.col("group_key")).alias("phase"))


def pick_source(feed_files: DataFrame) -> DataFrame:
    """The archive each atlas, wetland or dam group is read from, by format priority."""
    groups = dataset_group(feed_files)
    dams = feed_files.where(F.col("file_name").isin(*DAM_FILES)).select("file_name", F.lit("dam").alias("group_key"), F.lit("dam").alias("family"))
    cands = groups.unionByName(dams)
    low = F.lower(F.col("file_name"))
    prio = None
    for fam, suffixes in SOURCE_PRIORITY.items():
        for rank, suffix in enumerate(suffixes):
            cond = (F.col("family") == fam) & low.endswith(suffix)
            prio = F.when(cond, F.lit(rank)) if prio is None else prio.when(cond, F.lit(rank))
    ranked = cands.withColumn("_prio", prio).where(F.col("_prio").isNotNull())
    best = ranked.groupBy("group_key", "family").agg(F.min(F.struct("_prio", "file_name")).alias("_best"))
    return best.select("group_key", "family", F.col("_best.file_name").alias("archive_name"))


def _chosen(feed_files: DataFrame, features: DataFrame, family: str) -> DataFrame:
    picks = pick_source(feed_files).where(F.col("family") == family).select("archive_name", "group_key")
    return features.join(picks, "archive_name")


# ------------------------------------------------------------------ column lists


def rename_aliases(feed_files: DataFrame, features: DataFrame) -> DataFrame:
    """Canonical name of every key of the chosen atlas archives."""
    keys = merge_record_keys(_chosen(feed_files, features, "atlas")).select("archive_name", "key").distinct()
    return keys.select("archive_name", "key", alias_name(F.col("key"), ATLAS_ALIASES, True).alias("column_name"))


def atlas_survivors(feed_files: DataFrame, features: DataFrame) -> DataFrame:
    """Atlas columns after renaming, the leftmost of each name kept."""
    return surviving_columns(archive_columns(_chosen(feed_files, features, "atlas")), ATLAS_ALIASES, True)


def atlas_column_order(feed_files: DataFrame, features: DataFrame) -> DataFrame:
    """Final atlas column order: survivors plus Phase, preferred columns first."""
    surv = atlas_survivors(feed_files, features)
    phase = surv.select("archive_name").distinct().select(
        "archive_name", F.lit(0).alias("position"), F.lit("Phase").alias("column_name"), F.lit(None).cast("string").alias("source_key")
    )
    return order_columns(surv.unionByName(phase), ATLAS_PREFERRED)


# ------------------------------------------------------------------ record tables


def _column_arrays(columns: DataFrame) -> DataFrame:
    """Per archive: ``array<struct<position, column_name, source_key>>`` in position order.

    One row per archive holding its column list (a schema, not data).
    """
    return columns.groupBy("archive_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name", "source_key"))).alias("_cols")
    )


def _record_values(records: DataFrame, columns: DataFrame, value: Callable[[Column, Column], Column]) -> DataFrame:
    """Join records to their archive's column list and build the value array per record."""
    arrays = _column_arrays(columns)
    recs = records.select(
        "archive_name", "group_key", "record_no", record_map(merged_entries(F.col("attrs"))).alias("_map")
    ).join(arrays, "archive_name")
    vals = F.transform(F.col("_cols"), lambda c: value(c, F.try_element_at(F.col("_map"), c["source_key"])))
    return recs.select("archive_name", "group_key", "record_no", vals.alias("_vals"))


def _dedup_records(recs: DataFrame, keys: list[str]) -> DataFrame:
    """Records equal in every value (nulls equal) kept once, with the smallest record number."""
    return recs.groupBy(*keys, "_vals").agg(F.min("record_no").alias("record_no"))


def build_waterbody_atlas(feed_files: DataFrame, features: DataFrame) -> DataFrame:
    """Cleaned water-body atlas records in long form, per group and phase.

    Keys are merged, renamed, the leftmost of each name kept and a Phase
    column added; text is sanitised, state names title-cased and five
    columns read as numbers, all before records equal in every column are
    dropped.  ``number`` holds the numeric columns, ``value`` the others.
    """
    columns = atlas_column_order(feed_files, features)

    def value(c: Column, raw: Column) -> Column:
        name = c["column_name"]
        text = sanitize_text(F.when(name == "Phase", phase_of(F.col("group_key"))).otherwise(raw))
        text = F.when(name == "State_Name", title_case(text)).otherwise(text)
        numeric = name.isin(*ATLAS_NUMERIC)
        return F.struct(
            c["position"].alias("position"),
            name.alias("column_name"),
            F.when(~numeric, text).alias("value"),
            F.when(numeric, to_number(text)).alias("number"),
        )

    recs = _record_values(_chosen(feed_files, features, "atlas"), columns, value)
    kept = _dedup_records(recs, ["group_key"])
    return kept.select("group_key", "record_no", F.inline("_vals")).select(
        "group_key", "record_no", "position", "column_name", "value", "number"
    )


def build_wetland_atlas(feed_files: DataFrame, features: DataFrame, with_position: bool = False) -> DataFrame:
    """Cleaned wetland records in long form, per state group.

    Text is sanitised and keys renamed (leftmost of each name kept); records
    equal in every column are dropped first, and only then are latitude,
    longitude and area read as numbers.  ``with_position`` adds each
    column's 1-based place in its group's table.
    """
    columns = surviving_columns(archive_columns(_chosen(feed_files, features, "wetland")), WETLAND_ALIASES, True)

    def value(c: Column, raw: Column) -> Column:
        return F.struct(c["position"].alias("position"), c["column_name"].alias("column_name"), sanitize_text(raw).alias("text"))

    recs = _record_values(_chosen(feed_files, features, "wetland"), columns, value)
    kept = _dedup_records(recs, ["group_key"])
    long = kept.select("group_key", "record_no", F.inline("_vals"))
    numeric = F.col("column_name").isin(*WETLAND_NUMERIC)
    return long.select(
        "group_key",
        "record_no",
        *(["position"] if with_position else []),
        "column_name",
        F.when(~numeric, F.col("text")).alias("value"),
        F.when(numeric, to_number(F.col("text"))).alias("number"),
    )


def build_dam_register(feed_files: DataFrame, features: DataFrame, with_position: bool = False) -> DataFrame:
    """National dam register in long form: renamed (exact case), sanitised, deduplicated, no casts.

    ``with_position`` adds each column's 1-based place in the register.
    """
    columns = surviving_columns(archive_columns(_chosen(feed_files, features, "dam")), DAM_ALIASES, False)

    def value(c: Column, raw: Column) -> Column:
        return F.struct(c["position"].alias("position"), c["column_name"].alias("column_name"), sanitize_text(raw).alias("value"))

    recs = _record_values(_chosen(feed_files, features, "dam"), columns, value)
    kept = _dedup_records(recs, ["group_key"])
    return kept.select("record_no", F.inline("_vals")).select(
        "record_no", *(["position"] if with_position else []), "column_name", "value"
    )


def build_boundaries(features: DataFrame, with_position: bool = False) -> DataFrame:
    """Boundary archives flattened to attribute tables, names unchanged, text sanitised, deduplicated.

    ``with_position`` adds each column's 1-based place in its table.
    """
    feats = features.where(F.col("archive_name").isin(*BOUNDARY_ARCHIVES)).withColumn(
        "group_key", F.regexp_replace(F.col("archive_name"), r"(_shp|_geojson)\.zip$", "")
    )
    columns = archive_columns(feats).select(
        "archive_name", F.col("column_position").alias("position"), F.col("key").alias("column_name"), F.col("key").alias("source_key")
    )

    def value(c: Column, raw: Column) -> Column:
        return F.struct(c["position"].alias("position"), c["column_name"].alias("column_name"), sanitize_text(raw).alias("value"))

    recs = _record_values(feats, columns, value)
    kept = _dedup_records(recs, ["group_key"])
    return kept.select(F.col("group_key").alias("dataset"), "record_no", F.inline("_vals")).select(
        "dataset", "record_no", *(["position"] if with_position else []), "column_name", "value"
    )


def _point_records(features: DataFrame) -> DataFrame:
    return features.where(F.lower(F.col("archive_name")).endswith(".zip") & F.col("x").isNotNull() & F.col("y").isNotNull())


def scan_shapefile_points(features: DataFrame) -> DataFrame:
    """Each zipped-shapefile record with a point: its first vertex and attribute count."""
    return _point_records(features).select(
        "archive_name",
        "record_no",
        F.col("x").alias("longitude"),
        F.col("y").alias("latitude"),
        F.size("attrs").cast("int").alias("n_attrs"),
    )


def build_point_locations(features: DataFrame) -> DataFrame:
    """Attributes plus a point for every zipped-shapefile record, uncleaned, repeats kept.

    Attribute keys named latitude or longitude (any case) get an ``_attr``
    suffix so they cannot clash with the point's own columns.
    """
    zipped = features.where(F.lower(F.col("archive_name")).endswith(".zip"))
    columns = archive_columns(zipped)
    recs = _point_records(features).select(
        "archive_name", "record_no", "x", "y", record_map(merged_entries(F.col("attrs"))).alias("_map")
    )
    attrs = recs.join(columns, "archive_name").select(
        "archive_name",
        "record_no",
        F.when(F.lower(F.col("key")).isin("latitude", "longitude"), F.concat(F.col("key"), F.lit("_attr"))).otherwise(F.col("key")).alias("column_name"),
        F.try_element_at(F.col("_map"), F.col("key")).alias("value"),
    )
    points = recs.select(
        "archive_name",
        "record_no",
        F.inline(
            F.array(
                F.struct(F.lit("Longitude").alias("column_name"), F.col("x").cast("string").alias("value")),
                F.struct(F.lit("Latitude").alias("column_name"), F.col("y").cast("string").alias("value")),
            )
        ),
    )
    return attrs.unionByName(points)


def title_case_state(features: DataFrame) -> DataFrame:
    """Atlas state names in title case (last ``state_name`` entry of each record)."""
    atlas = features.where(F.lower(F.col("archive_name")).startswith("dwa_"))
    hits = F.filter(F.col("attrs"), lambda e: F.lower(strip_ws(e["key"])) == F.lit("state_name"))
    with_state = atlas.where(F.size(hits) > 0)
    return with_state.select(
        "archive_name", "record_no", title_case(F.try_element_at(hits, F.lit(-1))["value"]).alias("state_title")
    )


def long_master(long: DataFrame, group_col: str = "group_key") -> DataFrame:
    """National master of long-form group tables: records equal across groups kept once.

    Stacking tables by column name pads absent columns with nulls, so a
    record is its set of non-null (column, value, number) entries; equal
    sets collapse in a hash aggregate and the first (group, record) of each
    set represents it.  Each record's entry list is bounded by its width.
    A record without any value stays as one row with a null column name.
    """
    entry = F.when(
        F.col("value").isNotNull() | F.col("number").isNotNull(), F.struct("column_name", "value", "number")
    )
    recs = long.groupBy(group_col, "record_no").agg(F.array_sort(F.collect_list(entry)).alias("_rec"))
    kept = recs.groupBy("_rec").agg(F.min(F.struct(group_col, "record_no")).alias("_first"))
    return kept.select(
        F.col(f"_first.{group_col}").alias(group_col), F.col("_first.record_no").alias("record_no"), F.inline_outer("_rec")
    ).select(group_col, "record_no", "column_name", "value", "number")
