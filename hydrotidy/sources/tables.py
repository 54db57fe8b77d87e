"""Readers for the raw input tables.

A data root is a folder holding one Parquet dataset per table
(``feed_files.parquet``, ``feed_rows.parquet`` and so on).  Readers return
lazy DataFrames; Catalyst pushes later filters and projections into the scan.

The station line table is parsed cell by cell, which is CPU work proportional
to the lines.  A Parquet file splits only at row-group boundaries, so a small but
dense table (a few row groups) can arrive in fewer scan partitions than the
cluster has cores.  ``spread_lines`` then hashes such a scan on its line key
across all cores; a large table already has at least one split per core and
is returned untouched, so at scale the plan has no extra exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs the cleaning and audit jobs read.
TABLE_NAMES = (
    "feed_files",
    "feed_rows",
    "reservoir_log",
    "quality_samples",
    "gis_features",
    "state_list",
    "district_centres",
    "expected_feeds",
    "raw_csvs",
    "raw_archives",
)


# The station line table is by far the largest input and every cleaner parses
# it cell by cell; these columns identify one of its rows.  The other tables are
# small next to it, so an exchange would cost them more than it saves.
LINE_KEYS = {
    "feed_rows": ("file_name", "line_no"),
}

def spread_lines(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Hash-partition a scan on ``keys`` over all cores when it has fewer splits than cores.

    The split count comes from planning the scan (a file listing), no job
    runs.  The hash on the full row key is deterministic, so a retried task
    reads the same rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under the data root ``root``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if name in LINE_KEYS:
        return spread_lines(df, LINE_KEYS[name])
    return df


class Tables:
    """Lazy accessors for every raw table under one data root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
