"""Scan raw station CSV files into the line table, binding cells by column name.

Station CSVs do not share one header: columns are added, dropped, padded or
reordered from agency to agency.  A multi-file CSV read binds by position and
would silently mix such files up, so the scan reads the catalog first, groups
files by their header, and runs one splittable CSV read per header group, each
with a schema that sends every position to its line-table column
(``sources.headers.HEADER_COLUMNS``; the measure goes to ``reading``).  Every other
cell is kept, with its header name, in the array ``other_cells``.  The group reads
are stacked into one table of ``(file_name, line_no, <line columns>, other_cells)``.

Line numbers are exact and need no single-task window over a file.  Each
scanned row carries its split (``_metadata.file_block_start``) and a
``monotonically_increasing_id``, which counts rows consecutively inside a
split.  A small table with one row per (file, split) gives each split's first
id and its row count; a running sum over that table gives the lines before
each split, and ``line_no`` follows by arithmetic.  The scan is written once to
the checkpoint folder first, so the ids used by both steps are the same and a
lost executor re-reads Parquet instead of re-parsing CSV.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hydrotidy.session import cut_lineage
from hydrotidy.sources.headers import LINE_COLUMNS, OTHER_CELLS, OTHER_CELLS_TYPE, other_positions, with_header_arrays

# Options shared by every group read: cells stay text exactly as written (no
# trimming), a doubled quote inside a quoted cell is one quote, and an empty
# cell, quoted or not, reads as null as in the usual CSV tools.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def reader_path(c: Column) -> Column:
    """Decode the URL-encoded ``_metadata.file_path`` into the path as listed.

    A literal ``+`` is protected first, because URL decoding would turn it
    into a space while the encoded path keeps it as written.
    """
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def header_groups(files: DataFrame) -> list[tuple[list, list[str], bool, list[str]]]:
    """(line column per header position, names of the other cells, header spans lines, paths) per distinct header.

    A header whose raw names hold a line break is quoted over several
    physical lines, so its files must be read in multi-line mode.  Only
    catalog metadata reaches the driver (one short row per file): a reader
    needs its paths when the plan is built.
    """
    cat = with_header_arrays(files.where(F.col("header").isNotNull() & F.col("path").isNotNull()))
    spans = F.exists("header", lambda h: h.rlike("[\r\n]"))
    groups: dict[tuple, list[str]] = defaultdict(list)
    for row in cat.select("header_cols", "header_clean", spans.alias("spans"), "path").collect():
        others = tuple(row["header_clean"][i] for i in other_positions(row["header_cols"]))
        groups[(tuple(row["header_cols"]), others, bool(row["spans"]))].append(row["path"])
    return [
        (list(cols), list(others), spans, sorted(paths))
        for (cols, others, spans), paths in sorted(groups.items(), key=lambda kv: kv[1][0])
    ]


def _group_read(spark: SparkSession, cols: list, others: list[str], paths: list[str], multi_line: bool) -> DataFrame:
    """One CSV read for files sharing a header, each position bound to its line column.

    In multi-line mode the parser would otherwise guess the line separator
    from the first one it meets, which may be a CR LF inside a quoted header
    name; the separator is fixed to LF instead, and a CR that a CR LF file
    leaves at the end of the last cell is removed (a cell left empty is null,
    like every empty cell).
    """
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(len(cols))])
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    if multi_line:
        reader = reader.option("lineSep", "\n")
    raw = reader.csv(paths)
    last = len(cols) - 1
    if multi_line and last >= 0:
        trimmed = F.regexp_replace(F.col(f"_c{last}"), "\r$", "")
        raw = raw.withColumn(f"_c{last}", F.when(trimmed != "", trimmed))
    first_position = {}
    for i, col in enumerate(cols):
        if col is not None and col not in first_position:
            first_position[col] = i
    values = [
        (F.col(f"_c{first_position[c]}") if c in first_position else F.lit(None).cast("string")).alias(c)
        for c in LINE_COLUMNS
    ]
    cells = [
        F.struct(F.lit(name).alias("name"), F.col(f"_c{i}").alias("value")) for name, i in zip(others, other_positions(cols))
    ]
    values.append(F.array(*cells).cast(OTHER_CELLS_TYPE).alias(OTHER_CELLS))
    return raw.select(
        reader_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        *values,
    )


def number_lines(scanned: DataFrame) -> DataFrame:
    """Replace (block_start, row_id) by the 1-based line number inside each file.

    ``scanned`` must be a materialised table (ids fixed).  The per-split table
    is tiny next to the data (one row per split), so its window is cheap.
    """
    splits = scanned.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    before = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = scanned.join(splits, ["file_name", "block_start"])
    line_no = (F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1).cast("long")
    return numbered.select("file_name", line_no.alias("line_no"), *LINE_COLUMNS, OTHER_CELLS)


def scan_feed_files(spark: SparkSession, files: DataFrame, multi_line: bool = False) -> DataFrame:
    """Read the CSV files of a catalog into the line table.

    ``files`` holds ``file_name``, ``path`` (as Spark lists it, for example
    from ``read.format("binaryFile")``) and ``header`` (``array<string>``, the
    raw column names in file order).  Files without a header or path are
    skipped.  ``multi_line`` allows line breaks inside quoted cells; it makes
    each file one task, so it is off unless the data needs it.  Files whose
    header itself holds a line break are always read in multi-line mode.

    Returns ``file_name, line_no``, every line column (null where the file's
    header lacks it) and ``other_cells``, the name and text of every other
    cell in header order, so no source column is lost.
    """
    groups = header_groups(files)
    if not groups:
        empty = StructType(
            [StructField("file_name", StringType()), StructField("line_no", StringType())]
            + [StructField(c, StringType()) for c in LINE_COLUMNS]
        )
        return spark.createDataFrame([], empty).withColumns(
            {"line_no": F.col("line_no").cast("long"), OTHER_CELLS: F.array().cast(OTHER_CELLS_TYPE)}
        )
    reads = [_group_read(spark, cols, others, paths, multi_line or spans) for cols, others, spans, paths in groups]
    stacked = reads[0]
    for r in reads[1:]:
        stacked = stacked.unionByName(r)
    names = files.select("path", "file_name")
    scanned = cut_lineage(stacked.join(names, "path").drop("path"))
    return number_lines(scanned)


def bind_records(records: DataFrame) -> DataFrame:
    """Lines of ``sources.csv_bytes.scan_csv_records`` with their cells bound to the line table's columns by header name."""
    headers = with_header_arrays(records.where("record_no = 0").select("file_name", F.transform("cells", lambda c: F.coalesce(c, F.lit(""))).alias("header")))
    headers = headers.withColumnRenamed("header_cols", "columns")
    lines = records.where("record_no > 0").join(headers, "file_name")
    bound = [F.get("cells", F.array_position("columns", F.lit(c)).cast("int") - 1).alias(c) for c in LINE_COLUMNS]
    named = F.transform("header_clean", lambda name, i: F.struct(name.alias("name"), F.get("cells", i).alias("value"), F.get("columns", i).alias("column"), i.alias("place")))
    other = F.filter(named, lambda c: c["column"].isNull() | (F.array_position("columns", c["column"]) != c["place"] + 1))
    plain = F.transform(other, lambda c: F.struct(c["name"].alias("name"), c["value"].alias("value")))
    return lines.select("file_name", F.col("record_no").alias("line_no"), *bound, plain.alias(OTHER_CELLS))
