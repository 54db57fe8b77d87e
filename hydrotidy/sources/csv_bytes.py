"""Records of whole CSV files held as bytes, cut out in parallel even where quoted cells hold line breaks.

A file's bytes are split into ranges of equal length. Whether a line break ends a record depends on the quotes before it,
so every range first counts its quotes; a running sum over the ranges says whether a range starts inside a quoted cell.
Each range then cuts itself at its own record ends, and only the pieces at its edges are put together with their
neighbours'. Bytes are worked on as Latin-1 text, one character per byte, so a range may end within a character; the cells
become UTF-8 at the end. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotidy.operators.running import SUM, running
from hydrotidy.session import cut_lineage

RANGE_BYTES = 4 << 20
# Ranges, and lines, that one window covers.
BLOCK_RANGES = 4096
BLOCK_LINES = 65_536
# Characters that no byte stands for: record ends and cell ends outside quotes.
RECORD_END, CELL_END = "Ā", "ā"
BYTE_ORDER_MARK = "\xef\xbb\xbf"


def outside_quotes(sections: Column, inside_first: Column, change) -> Column:
    """Apply ``change(section, place)`` to the sections between quotes that lie outside quoted cells."""
    return F.transform(sections, lambda s, i: F.when((i + inside_first) % 2 == 0, change(s, i)).otherwise(s))


def text_lines(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every line of every file, from one record end to the next: ``file_name, line, text`` (Latin-1, quotes kept)."""
    starts = F.sequence(F.lit(0), F.greatest(F.floor((F.octet_length("content") - 1) / range_bytes), F.lit(0)).cast("int"))
    cut = F.transform(starts, lambda i: F.decode(F.substring(F.col("content"), i * range_bytes + 1, F.lit(range_bytes)), "ISO-8859-1"))
    ranges = files.where("octet_length(content) > 0").select("file_name", F.posexplode(cut).alias("range", "text"))
    ranges = cut_lineage(ranges.repartition("file_name", "range").withColumn("quotes", F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))))

    ranges = ranges.withColumn("block", F.floor(F.col("range") / BLOCK_RANGES))
    before = running(ranges.select("file_name", "block", "range", "quotes"), ["file_name"], "block", ["range"], SUM, before=F.col("quotes"))
    ranges = ranges.join(before.select("file_name", "range", "before"), ["file_name", "range"])
    ends = outside_quotes(F.split("text", '"', -1), F.col("before") % 2, lambda s, i: F.replace(s, F.lit("\n"), F.lit(RECORD_END)))
    pieces = ranges.select("file_name", "block", "range", F.split(F.array_join(ends, '"'), RECORD_END, -1).alias("pieces"))
    pieces = cut_lineage(pieces.withColumn("ends", F.size("pieces") - 1))

    firsts = running(pieces.select("file_name", "block", "range", "ends"), ["file_name"], "block", ["range"], SUM, first=F.col("ends"))
    placed = pieces.join(firsts.select("file_name", "range", "first"), ["file_name", "range"])
    placed = placed.select("file_name", "range", "first", "ends", F.posexplode("pieces").alias("place", "text"))
    placed = placed.withColumn("line", F.col("first") + F.col("place"))
    edge = (F.col("place") == 0) | (F.col("place") == F.col("ends"))
    parts = placed.where(edge).groupBy("file_name", "line").agg(F.array_sort(F.collect_list(F.struct("range", "text"))).alias("parts"))
    joined = parts.select("file_name", "line", F.array_join(F.col("parts.text"), "").alias("text"))
    return placed.where(~edge).select("file_name", "line", "text").unionByName(joined)


def with_cells(records: DataFrame) -> DataFrame:
    """Replace each record's ``text`` by its ``cells``: quotes resolved, text in UTF-8, empty ones null."""
    between = records.withColumn("sections", F.split("text", '"', -1)).withColumn("last", F.size("sections") - 1)
    # Two quotes with nothing between them, inside a quoted cell, stand for one.
    doubled = lambda s, i: F.when((s == "") & (i > 0) & (i < F.col("last")), F.lit('"')).otherwise(F.replace(s, F.lit(","), F.lit(CELL_END)))
    plain = F.array_join(outside_quotes(F.col("sections"), F.lit(0), doubled), "")
    utf8 = lambda c: F.make_valid_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    cells = F.transform(F.split(plain, CELL_END, -1), lambda c: F.when(c != "", utf8(c)))
    return between.withColumn("cells", cells).drop("text", "sections", "last")


def scan_csv_records(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the files in ``file_name, content``: ``file_name, record_no, cells``.

    A record ends at LF or CR LF outside quotes; lone CRs are text. Record 0 is the header, wholly empty lines are no
    records, a leading byte order mark is no text. ``cells`` is an array with null for empty cells. Files without bytes
    give no rows. The result doesn't depend on ``range_bytes``.
    """
    lines = text_lines(files, range_bytes)
    text = F.when((F.col("line") == 0) & F.startswith("text", F.lit(BYTE_ORDER_MARK)), F.substring("text", 4, 1 << 30)).otherwise(F.col("text"))
    lines = cut_lineage(lines.withColumn("text", text))
    final = lines.groupBy("file_name").agg(F.max("line").alias("final"))
    ended = lines.join(final, "file_name")
    ended = ended.withColumn("text", F.when(F.col("line") < F.col("final"), F.regexp_replace("text", r"\r\z", "")).otherwise(F.col("text")))
    records = ended.where("text != ''").select("file_name", F.floor(F.col("line") / BLOCK_LINES).alias("block"), "line", "text")
    numbered = running(records, ["file_name"], "block", ["line"], SUM, record_no=F.lit(1))
    return with_cells(numbered.select("file_name", "record_no", "text"))


def scan_csv_bytes(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per cell of every file in ``file_name, content``: ``file_name, record_no, position, column_name, value``.

    Cells stay as delivered but for their quotes: line breaks, outer spaces and doubled quotes inside a quoted cell are
    text. Empty cells and cells missing at a record's end are null; cells beyond the header are left out. Records count
    from 1 below the header. Empty files and null contents give no rows.
    """
    records = cut_lineage(scan_csv_records(files, range_bytes))
    headers = records.where("record_no = 0").select("file_name", F.col("cells").alias("header"))
    cells = records.where("record_no > 0").join(headers, "file_name").select("file_name", "record_no", F.posexplode("header").alias("place", "column_name"), "cells")
    return cells.select("file_name", "record_no", (F.col("place") + 1).alias("position"), F.coalesce("column_name", F.lit("")).alias("column_name"), F.get("cells", F.col("place")).alias("value"))
