"""Incremental cleaning runs: refresh only changed feeds, resume a stopped run.

Each station file is cleaned on its own, so a run can be cut along file
boundaries: restricting the catalog to some files yields exactly the rows a
full run would give for them, and writing with dynamic partition overwrite
replaces just those files' outputs.  A dataset folder appears only when its
write commits, which makes "folder exists" a reliable completion marker for
resuming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotidy.plans.outputs import write_observations, written_rows
from hydrotidy.plans.telemetry import clean_telemetry, master_plan
from hydrotidy.session import cut_lineage
from hydrotidy.sinks.csv_out import written_files


def changed_files(feed_files: DataFrame, since: str) -> DataFrame:
    """Catalog rows modified after ``since`` (``yyyy-MM-dd HH:mm:ss``)."""
    return feed_files.where(F.col("modified_at") > F.lit(since).cast("timestamp_ntz"))


def refresh_changed_feeds(feed_files: DataFrame, feed_rows: DataFrame, centres: DataFrame, since: str, out: str | None = None) -> DataFrame:
    """Re-clean only files changed after ``since``; optionally overwrite just their outputs.

    Every file is cleaned on its own, so restricting the catalog gives the
    same rows for those files as a full run.
    """
    obs = clean_telemetry(changed_files(feed_files, since), feed_rows, centres)
    if out is not None:
        obs = cut_lineage(obs)
        write_observations(obs, out)
    return obs


def completed_datasets(spark: SparkSession, out: str) -> DataFrame:
    """Datasets whose output is complete: a folder with at least one written part.

    Dynamic partition overwrite moves a dataset's folder into place only
    when its write job commits, so a folder that exists is whole.
    """
    try:
        files = written_files(spark, out)
        return files.select("dataset").distinct()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], "dataset string")
        raise


def resume_cleaning_run(feed_files: DataFrame, feed_rows: DataFrame, centres: DataFrame, out: str) -> DataFrame:
    """Finish a stopped run: clean and write only files whose output is not yet complete.

    Returns one row per file finished by this call with the rows read back.
    Files already complete are neither recomputed nor rewritten.
    """
    spark = feed_rows.sparkSession
    done = completed_datasets(spark, out).withColumnRenamed("dataset", "file_name")
    todo = feed_files.join(done, "file_name", "left_anti")
    targets = master_plan(todo).where(F.col("status") == "cleaned").select("file_name")
    names = [r[0] for r in targets.collect()]
    if not names:
        return spark.createDataFrame([], "dataset string, rows_written bigint")
    obs = cut_lineage(clean_telemetry(todo, feed_rows, centres))
    write_observations(obs, out)
    back = written_rows(spark, out).where(F.col("dataset").isin(*names))
    return back.groupBy("dataset").agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
