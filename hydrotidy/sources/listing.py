"""List a folder of raw files as a catalog: name, size, modification time and CSV header.

Names, sizes and times come from a ``binaryFile`` listing that selects no
contents, so no file is read.  Headers are read by the tasks: each opens its CSV
files as streams through Arrow's file systems (local, HDFS, S3 and others by
URI) and reads on until the first record closes under the CSV rules, so a header
may have any length and a quoted name may span lines.  The result has the layout of
the ``feed_files`` table plus each file's ``path``, ready for
``sources.feed_csv.scan_feed_files``.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def first_record(stream: BinaryIO) -> list[str] | None:
    """The first CSV record of a stream (a byte-order mark dropped), or None for an empty file."""
    text = io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline="")
    return next(csv.reader(text), None)


def open_path(path: str):
    """An input stream for a path as Spark lists it (not URL-encoded).

    Local ``file:`` paths are opened directly; other schemes are
    percent-encoded into a URI for Arrow's file-system resolution.
    """
    import pyarrow.fs as pafs

    if path.startswith("file:") or not re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path):
        return pafs.LocalFileSystem().open_input_stream(re.sub(r"^file:(//)?", "", path))
    fs, rel = pafs.FileSystem.from_uri(quote(path, safe=":/@"))
    return fs.open_input_stream(rel)


def read_csv_headers(paths: DataFrame) -> DataFrame:
    """``path, header``: the header of every CSV path, read in the tasks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path in batch["path"]:
                with open_path(path) as f:
                    out.append((path, first_record(f)))
            yield pd.DataFrame(out, columns=["path", "header"])

    return paths.select("path").mapInPandas(run, "path string, header array<string>")


def list_raw_files(spark: SparkSession, folder: str, glob: str = "*", csv_glob: str = r"(?i)\.csv$") -> DataFrame:
    """Catalog of the files under ``folder`` matching ``glob``: ``file_name, path, size_bytes, modified_at, header``.

    ``header`` is read for names matching ``csv_glob`` (a regular expression)
    and is null for other files.  Spark's listing leaves out empty files and
    names starting with ``_`` or ``.``.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
            "path",
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        )
    )
    headers = read_csv_headers(listed.where(F.col("file_name").rlike(csv_glob)))
    return listed.join(headers, "path", "left").select("file_name", "path", "size_bytes", "modified_at", "header")
