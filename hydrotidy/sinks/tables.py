"""Parquet outputs: one folder per dataset, as many files as its size needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_tables(df: DataFrame, out: str, dataset_col: str = "file_name") -> None:
    """Write one table per value of ``dataset_col`` into the folder ``dataset=<value>`` and replace only those tables.

    Rows are dealt out anew first: parts of a large dataset go to several tasks, small datasets share one. So the number
    of files follows the rows written, not the number of tasks before.
    """
    dealt = df.withColumn("dataset", F.col(dataset_col)).hint("rebalance", "dataset")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset").parquet(out)
