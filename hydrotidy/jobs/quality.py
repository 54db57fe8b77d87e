"""Water-quality and generic CSV jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrotidy.plans import quality
from hydrotidy.sources.tables import Tables


def sanitize_strings(spark: SparkSession, root: str) -> DataFrame:
    """Water-quality samples with line breaks and outer spaces removed."""
    return quality.sanitize_strings(Tables(spark, root).quality_samples)


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Water-quality lines that do not repeat an earlier line of their file."""
    return quality.distinct_rows(Tables(spark, root).quality_samples)


def normalize_date_columns(spark: SparkSession, root: str) -> DataFrame:
    """Sample dates in one text format, unparsed text kept."""
    return quality.normalize_date_columns(Tables(spark, root).quality_samples)


def union_master(spark: SparkSession, root: str) -> DataFrame:
    """All water-quality files stacked without repeats."""
    return quality.union_master(Tables(spark, root).quality_samples)


def build_water_quality_master(spark: SparkSession, root: str) -> DataFrame:
    """Tidied per-file water-quality lines."""
    return quality.build_water_quality_master(Tables(spark, root).quality_samples)


def clean_generic_csv(spark: SparkSession, root: str) -> DataFrame:
    """Station CSVs tidied with all their columns."""
    t = Tables(spark, root)
    return quality.clean_generic_csv(t.feed_files, t.feed_rows)
