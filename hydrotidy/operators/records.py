"""Key/value records from GIS archives: merging, widening, renaming, ordering.

A record arrives as ``attrs: array<struct<key, value>>`` in source order.
Merging repeated keys is a per-row array expression (no shuffle).  Widening
needs each archive's column list, the keys in order of first appearance; that
list is a small per-archive aggregate, and every record is then expanded
against its archive's list, so archives are processed in parallel and no
record or archive passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotidy.functions.text import strip_ws


def merged_entries(attrs: Column) -> Column:
    """Distinct keys in first-appearance order, each with the value of its last entry.

    ``array<struct<key, value, position>>``; ``position`` is 1-based among
    the distinct keys.  A null value of the last entry wins like any other.
    """
    keys = F.array_distinct(F.transform(attrs, lambda e: e["key"]))
    return F.transform(
        keys,
        lambda k, i: F.struct(
            k.alias("key"),
            F.try_element_at(F.filter(attrs, lambda e: e["key"].eqNullSafe(k)), F.lit(-1))["value"].alias("value"),
            (i + 1).cast("int").alias("position"),
        ),
    )


def record_map(merged: Column) -> Column:
    """``map<key, value>`` of a merged record (null keys dropped)."""
    return F.map_from_entries(F.transform(F.filter(merged, lambda e: e["key"].isNotNull()), lambda e: F.struct(e["key"], e["value"])))


def merge_record_keys(features: DataFrame) -> DataFrame:
    """One row per (archive, record, distinct key): last value and first position."""
    return features.select("archive_name", "record_no", F.inline(merged_entries(F.col("attrs")))).select(
        "archive_name", "record_no", "key", "value", "position"
    )


def archive_columns(features: DataFrame) -> DataFrame:
    """Per archive, its distinct keys ordered by first appearance (record, then position).

    ``(archive_name, key, column_position)``.  The window runs over the
    small key table, one partition per archive.
    """
    firsts = (
        merge_record_keys(features)
        .where(F.col("key").isNotNull())
        .groupBy("archive_name", "key")
        .agg(F.min(F.struct("record_no", "position")).alias("_first"))
    )
    w = Window.partitionBy("archive_name").orderBy(F.col("_first").asc(), F.col("key").asc())
    return firsts.select("archive_name", "key", F.row_number().over(w).cast("int").alias("column_position"))


def widen_records(features: DataFrame) -> DataFrame:
    """Every record against every column of its archive: value or null when absent."""
    cols = archive_columns(features)
    recs = features.select("archive_name", "record_no", record_map(merged_entries(F.col("attrs"))).alias("_map"))
    return recs.join(cols, "archive_name").select(
        "archive_name",
        "record_no",
        "column_position",
        F.col("key").alias("column_name"),
        F.try_element_at(F.col("_map"), F.col("key")).alias("value"),
    )


def alias_name(key: Column, aliases: dict[str, str], ignore_case: bool) -> Column:
    """Canonical column name for a key: the alias of its (trimmed, lower-cased) form, else itself."""
    mapping = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))])
    probe = F.lower(strip_ws(key)) if ignore_case else key
    return F.coalesce(F.try_element_at(mapping, probe), key)


def surviving_columns(columns: DataFrame, aliases: dict[str, str], ignore_case: bool) -> DataFrame:
    """Rename an archive's columns and keep only the leftmost of each resulting name.

    Input ``(archive_name, key, column_position)``; output
    ``(archive_name, position, column_name, source_key)`` with positions
    renumbered among the survivors, in the original order.
    """
    named = columns.withColumn("column_name", alias_name(F.col("key"), aliases, ignore_case))
    first = named.groupBy("archive_name", "column_name").agg(F.min("column_position").alias("column_position"))
    kept = named.join(first, ["archive_name", "column_name", "column_position"], "left_semi")
    w = Window.partitionBy("archive_name").orderBy("column_position")
    return kept.select(
        "archive_name",
        F.row_number().over(w).cast("int").alias("position"),
        "column_name",
        F.col("key").alias("source_key"),
    )


def order_columns(columns: DataFrame, preferred: tuple[str, ...], extra: dict[str, int] | None = None) -> DataFrame:
    """Put present ``preferred`` columns first in that order, then the rest in their order.

    Input and output ``(archive_name, position, column_name, ...)``.
    """
    rank = F.create_map(*[x for i, name in enumerate(preferred) for x in (F.lit(name), F.lit(i))])
    pref = F.try_element_at(rank, F.col("column_name"))
    key = F.struct(pref.isNull().alias("_rest"), F.coalesce(pref, F.lit(0)).alias("_pref"), F.col("position").alias("_pos"))
    w = Window.partitionBy("archive_name").orderBy(key)
    return columns.withColumn("position", F.row_number().over(w).cast("int"))
