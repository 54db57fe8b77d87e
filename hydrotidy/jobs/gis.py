"""GIS jobs: archive grouping and choice, record merging and widening, atlas and register tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from hydrotidy.operators import records
from hydrotidy.plans import gis
from hydrotidy.sources.tables import Tables


def dataset_group(spark: SparkSession, root: str) -> DataFrame:
    """Group key and family of atlas and wetland archives."""
    return gis.dataset_group(Tables(spark, root).feed_files)


def atlas_phase(spark: SparkSession, root: str) -> DataFrame:
    """Phase of every water-body atlas group."""
    return gis.atlas_phase(Tables(spark, root).feed_files)


def pick_source(spark: SparkSession, root: str) -> DataFrame:
    """Archive chosen per atlas, wetland and dam group."""
    return gis.pick_source(Tables(spark, root).feed_files)


def merge_record_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys of each GIS record collapsed, last value winning."""
    return records.merge_record_keys(Tables(spark, root).gis_features)


def widen_records(spark: SparkSession, root: str) -> DataFrame:
    """Each archive's records against its full column list."""
    return records.widen_records(Tables(spark, root).gis_features)


def rename_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Canonical column names of the chosen atlas archives' keys."""
    t = Tables(spark, root)
    return gis.rename_aliases(t.feed_files, t.gis_features)


def drop_duplicate_columns(spark: SparkSession, root: str) -> DataFrame:
    """Atlas columns after renaming, leftmost of each name kept."""
    t = Tables(spark, root)
    return gis.atlas_survivors(t.feed_files, t.gis_features).select("archive_name", "position", "column_name", "source_key")


def order_columns(spark: SparkSession, root: str) -> DataFrame:
    """Final atlas column order with the preferred columns first."""
    t = Tables(spark, root)
    return gis.atlas_column_order(t.feed_files, t.gis_features).select("archive_name", "position", "column_name")


def title_case_state(spark: SparkSession, root: str) -> DataFrame:
    """Atlas state names in title case."""
    return gis.title_case_state(Tables(spark, root).gis_features)


def build_waterbody_atlas(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned water-body atlas records in long form."""
    t = Tables(spark, root)
    return gis.build_waterbody_atlas(t.feed_files, t.gis_features)


def build_wetland_atlas(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned wetland records in long form."""
    t = Tables(spark, root)
    return gis.build_wetland_atlas(t.feed_files, t.gis_features)


def build_dam_register(spark: SparkSession, root: str) -> DataFrame:
    """National dam register in long form."""
    t = Tables(spark, root)
    return gis.build_dam_register(t.feed_files, t.gis_features)


def build_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary archives as attribute tables in long form."""
    return gis.build_boundaries(Tables(spark, root).gis_features)


def build_point_locations(spark: SparkSession, root: str) -> DataFrame:
    """Attributes plus a point for every zipped-shapefile record."""
    return gis.build_point_locations(Tables(spark, root).gis_features)


def scan_shapefile_points(spark: SparkSession, root: str) -> DataFrame:
    """First vertex and attribute count of every zipped-shapefile record."""
    return gis.scan_shapefile_points(Tables(spark, root).gis_features)


def atlas_master(spark: SparkSession, root: str) -> DataFrame:
    """National atlas master: every group's records, equal records across groups kept once."""
    t = Tables(spark, root)
    long = gis.build_waterbody_atlas(t.feed_files, t.gis_features)
    return gis.long_master(long, "group_key")


def wetland_master(spark: SparkSession, root: str) -> DataFrame:
    """National wetland master: every group's records, equal records across groups kept once."""
    t = Tables(spark, root)
    long = gis.build_wetland_atlas(t.feed_files, t.gis_features)
    return gis.long_master(long, "group_key")



