"""Tables that follow a catalog of files: a run reads new and changed files only and rewrites only what they touch.

The folder of such a table holds one folder per run:

- ``rows``: what each file contributes, by bucket; ``table``: the finished rows of the same buckets,
- ``files``: the journal, one row per file taken in so far and bucket it touches, with the file's stamp,
- ``buckets``: which run holds the current version of each bucket. It is written last, so a run counts from then on; one
  that stops earlier leaves a folder that nobody reads, and the next run does its work again.

Older versions of a bucket stay, so readers of the former table are not disturbed. One run at a time may write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotidy.session import cut_lineage

Step = Callable[[DataFrame], DataFrame]


def _runs(spark: SparkSession, out: str, holding: str = "") -> list[int]:
    """Numbers of the runs in ``out`` that hold the file ``holding``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/run=*{holding}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [int(str(f.getPath()).rsplit("run=", 1)[1].split("/")[0]) for f in found]


def _last_run(spark: SparkSession, out: str) -> int | None:
    return max(_runs(spark, out, "/buckets/_SUCCESS"), default=None)


def _part(out: str, run: int, part: str) -> str:
    return f"{out.rstrip('/')}/run={run}/{part}"


def _write(df: DataFrame, bucket: Column, folder: str) -> None:
    """Write one folder per bucket, and beside them an empty table that keeps the columns where there are none."""
    df.limit(0).write.parquet(f"{folder}-columns")
    df.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)


def _read(spark: SparkSession, out: str, run: int, part: str, buckets: DataFrame) -> DataFrame:
    """``rows`` or ``table`` in the given versions of ``buckets``. The driver holds one path per bucket."""
    paths = [_part(out, b["run"], f"{part}/bucket={b['bucket']}") for b in buckets.collect()]
    return spark.read.parquet(_part(out, run, f"{part}-columns"), *paths)


def read_grown(spark: SparkSession, out: str) -> DataFrame:
    """The table as the last complete run left it."""
    run = _last_run(spark, out)
    if run is None:
        raise FileNotFoundError(f"no complete run in {out}")
    return _read(spark, out, run, "table", spark.read.parquet(_part(out, run, "buckets")))


def grow(out: str, files: DataFrame, stamp: list[str], rows_of: Step, finish: Step, bucket: Column) -> None:
    """Bring the table in the folder ``out`` up to date with the catalog ``files``, one row per ``file_name``.

    A file has changed if one of its ``stamp`` columns has. ``rows_of`` gives the rows of some files, ``file_name`` among
    their columns, and ``finish`` makes the table of such rows. ``bucket`` is text of letters, digits and ``-`` made of
    columns that both have; the finished rows of a bucket must follow from its own rows alone. The result equals
    ``finish(rows_of(files))``, whatever the order in which files came, changed or left.
    """
    spark = files.sparkSession
    last = _last_run(spark, out)
    run = max(_runs(spark, out), default=0) + 1
    catalog = files.select("file_name", F.struct(*stamp).alias("stamp"))
    if last is None:
        journal = spark.createDataFrame([], catalog.schema.add("bucket", "string"))
        versions = spark.createDataFrame([], "bucket string, run int")
    else:
        journal, versions = (spark.read.parquet(_part(out, last, part)) for part in ("files", "buckets"))

    now = catalog.withColumnRenamed("stamp", "now")
    same = cut_lineage(journal.join(now, "file_name").where(F.col("stamp").eqNullSafe(F.col("now"))).drop("now"))
    fresh = cut_lineage(rows_of(files.join(same, "file_name", "left_anti")))
    held = cut_lineage(fresh.select("file_name", bucket.alias("bucket")).distinct())
    gone = journal.join(same, "file_name", "left_anti")
    touched = cut_lineage(held.select("bucket").union(gone.select("bucket")).where("bucket is not null").distinct())

    rows = fresh
    if last is not None:
        former = _read(spark, out, last, "rows", versions.join(touched, "bucket", "left_semi"))
        rows = former.join(same, "file_name", "left_semi").unionByName(fresh)
    _write(rows, bucket, _part(out, run, "rows"))
    written = spark.read.schema(rows.schema).parquet(_part(out, run, "rows")).select(rows.columns)
    _write(finish(written), bucket, _part(out, run, "table"))

    taken_in = catalog.join(same, "file_name", "left_anti").join(held, "file_name", "left")
    journal = cut_lineage(same.unionByName(taken_in))
    journal.write.parquet(_part(out, run, "files"))
    # A touched bucket whose last file has left has no version any more.
    current = journal.select("bucket").distinct().join(touched, "bucket", "left_semi").withColumn("run", F.lit(run))
    versions.join(touched, "bucket", "left_anti").unionByName(current).write.parquet(_part(out, run, "buckets"))
