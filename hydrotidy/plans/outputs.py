"""Writing cleaned outputs: per-dataset CSV folders, bounded parts, manifests, refresh and resume.

Each function takes an output folder.  Datasets are written with dynamic
partition overwrite, so a run replaces only the datasets it writes; results
are reported from what is read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrotidy.functions.text import clean_header_name
from hydrotidy.plans import gis, quality, telemetry
from hydrotidy.plans.lines import CANONICAL_COLUMNS
from hydrotidy.plans.telemetry import clean_telemetry
from hydrotidy.session import cut_lineage
from hydrotidy.sinks.csv_out import read_datasets, write_bounded_datasets, write_datasets, write_wide_tables, written_files
from hydrotidy.sources.headers import OTHER_CELLS, other_positions, with_header_arrays

# Columns of a written observation file; the value column is named after the metric.
OBSERVATION_COLUMNS = [c for c in CANONICAL_COLUMNS if c not in ("file_name", "metric", "value")]
READ_BACK_SCHEMA = (
    "line_no BIGINT, station STRING, state STRING, district STRING, tehsil STRING, block STRING, river STRING, "
    "basin STRING, latitude DOUBLE, longitude DOUBLE, acquisition_time TIMESTAMP_NTZ, value DOUBLE"
)
MAX_PART_BYTES = 45 * 1024 * 1024


def _metrics(observations: DataFrame) -> list[str]:
    """Distinct metric names (a handful of strings) to give each schema its own write."""
    return sorted(r[0] for r in observations.select("metric").distinct().collect())


def _per_metric(observations: DataFrame, metric: str) -> DataFrame:
    return observations.where(F.col("metric") == metric).select(
        F.col("file_name").alias("dataset"), *[c for c in OBSERVATION_COLUMNS if c in observations.columns], F.col("value").alias(metric)
    )


def write_observations(observations: DataFrame, out: str, max_bytes: int | None = None) -> None:
    """Write canonical observations, one CSV folder per source file.

    Files of one metric share a schema and one write; with ``max_bytes``
    each part holds whole rows and its header and stays within the bound.
    """
    for metric in _metrics(observations):
        df = _per_metric(observations, metric)
        if max_bytes:
            write_bounded_datasets(df, out, max_bytes)
        else:
            write_datasets(df, out, ("line_no",))


def written_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rows read back from written observation folders, tagged with their dataset."""
    return read_datasets(spark, out, READ_BACK_SCHEMA)


def write_cleaned_feeds(feed_files: DataFrame, feed_rows: DataFrame, centres: DataFrame, out: str) -> DataFrame:
    """Clean every station feed, write one folder per file, and report rows read back."""
    spark = feed_rows.sparkSession
    obs = cut_lineage(clean_telemetry(feed_files, feed_rows, centres))
    write_observations(obs, out)
    written = set(r[0] for r in obs.select("file_name").distinct().collect())
    back = written_rows(spark, out).where(F.col("dataset").isin(*written)) if written else written_rows(spark, out).limit(0)
    return back.groupBy("dataset").agg(F.count(F.lit(1)).cast("long").alias("rows_written"))


def write_bounded(feed_files: DataFrame, feed_rows: DataFrame, centres: DataFrame, out: str, max_bytes: int = MAX_PART_BYTES) -> DataFrame:
    """As ``write_cleaned_feeds`` with parts of at most ``max_bytes``; reports parts and sizes."""
    spark = feed_rows.sparkSession
    obs = cut_lineage(clean_telemetry(feed_files, feed_rows, centres))
    write_observations(obs, out, max_bytes)
    rows = written_rows(spark, out).groupBy("dataset").agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
    parts = written_files(spark, out).groupBy("dataset").agg(
        F.count(F.lit(1)).cast("long").alias("parts"), F.max("bytes").cast("long").alias("max_part_bytes")
    )
    return rows.join(parts, "dataset", "left")


def run_batch_cleaners(
    feed_files: DataFrame, feed_rows: DataFrame, reservoir_log: DataFrame, centres: DataFrame, out: str
) -> DataFrame:
    """Run every batch cleaner, write one folder per cleaner and file, and audit each file.

    A file with no lines, too few bytes or no measure is skipped, one without
    a column its cleaner needs has failed; neither stops the others.
    ``rows_written`` is counted from the written files.  A rerun into the
    same folder replaces the files it writes with equal ones.
    """
    spark = feed_rows.sparkSession
    line_counts, log_counts = (cut_lineage(t.groupBy("file_name").agg(F.count("*").alias("lines"))) for t in (feed_rows, reservoir_log))
    # The audit of a cleaner counts on the parsed lines that the cleaner starts from.
    rain, hydrology = telemetry.rainfall_lines(feed_files, feed_rows), telemetry.hydrology_lines(feed_files, feed_rows)
    climate, lean = telemetry.climate_lines(feed_files, feed_rows), telemetry.lean_lines(feed_files, feed_rows).written()
    runs = {
        "clean_rainfall_idw": (telemetry.clean_rainfall_idw(feed_files, feed_rows, centres, first=rain), rain),
        "clean_hydrology": (telemetry.clean_hydrology(feed_files, feed_rows, first=hydrology), hydrology),
        "clean_climate": (telemetry.clean_climate(feed_files, feed_rows, first=climate), climate),
        "clean_climate_lean": (telemetry.clean_climate_lean(feed_files, feed_rows, first=lean), lean),
        "clean_reservoir_log": (telemetry.clean_reservoir_log(reservoir_log), None),
    }
    reports = []
    for cleaner, (observations, first) in runs.items():
        audit = telemetry.audit_first_lines(first, line_counts) if first else telemetry.reservoir_audit(feed_files, reservoir_log)
        observations = cut_lineage(observations)
        folder = f"{out.rstrip('/')}/{cleaner}"
        write_observations(observations, folder)
        if observations.isEmpty():
            written = observations.select(F.col("file_name").alias("dataset"))
        else:
            schema = ", ".join(c for c in READ_BACK_SCHEMA.split(", ") if c.split()[0] in observations.columns)
            written = read_datasets(spark, folder, schema)
        written = written.groupBy(F.col("dataset").alias("file_name")).agg(F.count(F.lit(1)).alias("rows_written"))
        with_lines = (line_counts if first else log_counts).select("file_name", F.lit(True).alias("_lines"))
        audit = audit.join(with_lines, "file_name", "left").join(written, "file_name", "left")
        status = F.when(F.col("_lines").isNull(), "skipped").otherwise(F.col("status"))
        cleaned = status == "cleaned"
        reports.append(
            audit.select(
                F.lit(cleaner).alias("cleaner"),
                "file_name",
                *[F.when(cleaned, F.col(c)).alias(c) for c in ("metric", *telemetry.AUDIT_COUNTS)],
                F.when(cleaned, F.coalesce("rows_written", F.lit(0))).cast("long").alias("rows_written"),
                status.alias("status"),
            )
        )
    stacked = reports[0]
    for report in reports[1:]:
        stacked = stacked.unionByName(report)
    return stacked


def export_manifest(feed_files: DataFrame, features: DataFrame, out: str) -> DataFrame:
    """Write each water-body atlas group (long form) and list what was written.

    ``total_records`` counts the group's records after dedup; ``size_mb`` is
    the byte size of the written folder in MiB, rounded to two places.
    """
    spark = features.sparkSession
    long = cut_lineage(gis.build_waterbody_atlas(feed_files, features))
    write_datasets(long.withColumnRenamed("group_key", "dataset"), out, ("record_no", "position"))
    sizes = written_files(spark, out).groupBy("dataset").agg(F.sum("bytes").alias("_bytes"))
    counts = long.groupBy(F.col("group_key").alias("dataset")).agg(F.count_distinct("record_no").cast("long").alias("total_records"))
    picks = gis.pick_source(feed_files).where(F.col("family") == "atlas").select(
        F.col("group_key").alias("dataset"), F.col("archive_name").alias("source")
    )
    j = counts.join(picks, "dataset", "left").join(sizes, "dataset", "left")
    return j.select(
        "dataset",
        "source",
        gis.phase_of(F.col("dataset")).alias("phase"),
        "total_records",
        F.concat(F.lit("cleaned_"), F.col("dataset"), F.lit(".csv")).alias("clean_file"),
        F.bround(F.coalesce(F.col("_bytes"), F.lit(0)) / F.lit(1048576.0), 2).alias("size_mb"),
    )


def _master_positions(long: DataFrame, group_col: str) -> DataFrame:
    """Column places of a master stacked by name: first appearance over groups in name order.

    The window runs over the distinct column names only (a schema, not data).
    """
    first = long.groupBy("column_name").agg(F.min(F.struct(group_col, "position")).alias("_first"))
    w = Window.orderBy(F.col("_first"))
    return first.select("column_name", F.row_number().over(w).cast("int").alias("position"))


def _master_long(long: DataFrame, group_col: str, name: str) -> DataFrame:
    """A national master in long form, each record keyed by its first member (group, record)."""
    master = gis.long_master(long.drop("position"), group_col)
    return master.join(_master_positions(long, group_col), "column_name").select(
        F.lit(name).alias("dataset"), F.col(group_col).alias("group_key"), "record_no", "position", "column_name", "value", "number"
    )


def write_gis_tables(feed_files: DataFrame, features: DataFrame, out: str) -> DataFrame:
    """Write every GIS table as a wide CSV folder and list what was written.

    Tables: one per water-body atlas group and per wetland group (the
    archive ``pick_source`` chose), the dam register, one per boundary
    archive, and the two national masters (groups stacked by column name,
    equal records kept once).  The manifest row of each dataset gives its
    kind, source archive, records and the bytes of the files written.
    """
    spark = features.sparkSession
    picks = gis.pick_source(feed_files).select(F.col("group_key").alias("dataset"), "archive_name")
    atlas = cut_lineage(gis.build_waterbody_atlas(feed_files, features))
    wetland = cut_lineage(gis.build_wetland_atlas(feed_files, features, with_position=True))
    cols = ["dataset", "record_no", "position", "column_name", "value", "number"]
    tables = [
        ("atlas", atlas.withColumnRenamed("group_key", "dataset").select(*cols)),
        ("wetland", wetland.withColumnRenamed("group_key", "dataset").select(*cols)),
        ("dam", gis.build_dam_register(feed_files, features, with_position=True).select(
            F.lit("dam").alias("dataset"), "record_no", "position", "column_name", "value", F.lit(None).cast("double").alias("number"))),
        ("boundary", gis.build_boundaries(features, with_position=True).withColumn("number", F.lit(None).cast("double")).select(*cols)),
        ("atlas master", _master_long(atlas, "group_key", "atlas_master")),
        ("wetland master", _master_long(wetland, "group_key", "wetland_master")),
    ]
    counts = []
    for kind, table in tables:
        # Each table is read three times (layouts, write, count); one cut keeps it from being rebuilt.
        long = cut_lineage(table)
        keys = ("group_key", "record_no") if "group_key" in long.columns else ("record_no",)
        write_wide_tables(long, out, "dataset", keys)
        records = F.count_distinct(*keys).cast("long").alias("records")
        counts.append(long.groupBy("dataset").agg(records).withColumn("kind", F.lit(kind)))
    stacked = counts[0]
    for c in counts[1:]:
        stacked = stacked.unionByName(c)
    sizes = written_files(spark, out).groupBy("dataset").agg(F.sum("bytes").cast("long").alias("bytes"))
    sources = picks.unionByName(
        features.where(F.col("archive_name").isin(*gis.BOUNDARY_ARCHIVES)).select(
            F.regexp_replace("archive_name", r"(_shp|_geojson)\.zip$", "").alias("dataset"), "archive_name"
        ).distinct()
    )
    return stacked.join(sources, "dataset", "left").join(sizes, "dataset", "left").select(
        "dataset", "kind", F.col("archive_name").alias("source"), "records", F.coalesce(F.col("bytes"), F.lit(0)).alias("bytes")
    )


# Water-quality files list the shared columns, then the measures of their kind,
# in this order; a header maps onto these table columns position by position.
QUALITY_SHARED = ("station", "agency", "state", "district", "river", "basin", "latitude", "longitude", "sample_date")
QUALITY_MEASURES = {
    "physical": ("conductivity", "colour", "odour", "turbidity", "temperature", "total_solids"),
    "biological": ("bod", "cod", "fecal_coliform", "total_coliform"),
}


def _unique_names(names: list[str]) -> list[str]:
    """Header names made unique as CSV tools do: a repeated name (in any case) gets ``.1``, ``.2`` and so on."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n.lower(), 0)
        out.append(n if k == 0 else f"{n}.{k}")
        seen[n.lower()] = k + 1
    return out


def _source_cell(src: str | int | None) -> Column:
    """A layout entry's cell: a table column by name, one of the other cells by place, or null."""
    if src is None:
        return F.lit(None).cast("string")
    return F.get(F.col(OTHER_CELLS), F.lit(src))["value"] if isinstance(src, int) else F.col(src)


def _write_layouts(rows: DataFrame, layouts: dict[tuple, list[str]], out: str) -> None:
    """One write per layout: the files sharing it, each cell selected under its header name."""
    for layout, files in sorted(layouts.items()):
        names = _unique_names([name for name, _ in layout])
        cols = [_source_cell(src).alias(name) for name, (_, src) in zip(names, layout)]
        part = rows.where(F.col("file_name").isin(*files)).select(F.col("file_name").alias("dataset"), F.col("line_no").alias("_line"), *cols)
        write_datasets(part, out, ("_line",), hidden=("_line",))


def _manifest(spark: SparkSession, counts: DataFrame, out: str) -> DataFrame:
    sizes = written_files(spark, out).groupBy("dataset").agg(F.sum("bytes").cast("long").alias("bytes"))
    return counts.join(sizes, "dataset", "left").select("dataset", "records", F.coalesce(F.col("bytes"), F.lit(0)).alias("bytes"))


def quality_layouts(feed_files: DataFrame) -> dict[tuple, list[str]]:
    """Per distinct water-quality header: ((clean name, table column), ...) and its files.

    Only catalog rows of water-quality files reach the driver.
    """
    rows = feed_files.where(F.lower("file_name").startswith("swq_") & F.col("header").isNotNull()).select(
        "file_name", F.transform("header", clean_header_name).alias("names")
    ).collect()
    layouts: dict[tuple, list[str]] = {}
    for r in rows:
        kind = "biological" if "biological" in r["file_name"].lower() else "physical"
        sources = QUALITY_SHARED + QUALITY_MEASURES[kind]
        layout = tuple((name, sources[i] if i < len(sources) else None) for i, name in enumerate(r["names"]))
        layouts.setdefault(layout, []).append(r["file_name"])
    return layouts


def write_quality_tables(feed_files: DataFrame, samples: DataFrame, out: str, normalize_dates: bool = True) -> DataFrame:
    """Write one tidy table per water-quality file under its own header, plus the national master.

    Per file: text sanitised, dates rewritten, repeated lines kept once
    (``quality.tidy_samples``).  The master (``water_quality_master``) stacks
    all files with repeats across files removed (``quality.union_master``).
    Returns the manifest: records and bytes written per dataset.
    """
    spark = samples.sparkSession
    tidy = cut_lineage(quality.tidy_samples(samples, normalize_dates))
    _write_layouts(tidy, quality_layouts(feed_files), out)
    master = cut_lineage(quality.union_master(samples))
    write_datasets(master.select(F.lit("water_quality_master").alias("dataset"), *master.columns), out)
    counts = tidy.groupBy(F.col("file_name").alias("dataset")).agg(F.count(F.lit(1)).alias("records")).unionByName(
        master.agg(F.count(F.lit(1)).alias("records")).select(F.lit("water_quality_master").alias("dataset"), "records")
    )
    return _manifest(spark, counts, out)


def generic_layouts(feed_files: DataFrame, files: list[str] | None = None, other_cells: bool = False) -> dict[tuple, list[str]]:
    """Per distinct station-feed header: ((clean name, line column), ...) and its files.

    With ``other_cells``, header entries outside the line columns name their place in that array.
    """
    cat = with_header_arrays(feed_files.where(F.col("header").isNotNull()))
    if files is not None:
        cat = cat.where(F.col("file_name").isin(*files))
    layouts: dict[tuple, list[str]] = {}
    for r in cat.select("file_name", "header_clean", "header_cols").collect():
        sources = list(r["header_cols"])
        if other_cells:
            for place, i in enumerate(other_positions(r["header_cols"])):
                sources[i] = place
        layout = tuple(zip(r["header_clean"], sources))
        layouts.setdefault(layout, []).append(r["file_name"])
    return layouts


def write_generic_tables(feed_files: DataFrame, feed_rows: DataFrame, out: str) -> DataFrame:
    """Write one tidy table per station CSV under its own header (nothing filled or cast); the manifest."""
    spark = feed_rows.sparkSession
    tidy = cut_lineage(quality.tidy_generic_lines(feed_files, feed_rows))
    counts = cut_lineage(tidy.groupBy(F.col("file_name").alias("dataset")).agg(F.count(F.lit(1)).alias("records")))
    written = [r["dataset"] for r in counts.select("dataset").collect()]
    _write_layouts(tidy, generic_layouts(feed_files, written, OTHER_CELLS in tidy.columns), out)
    return _manifest(spark, counts, out)
