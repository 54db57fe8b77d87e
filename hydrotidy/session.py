"""Session-level helpers: the checkpoint folder and lineage cuts.

Nothing here changes the caller's session settings except
``ensure_checkpoint_dir``, which only fills in ``spark.checkpoint.dir`` when
the cluster left it unset (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one if unset.

    Clusters name a shared folder in ``spark.checkpoint.dir``; that setting is
    always respected.  Only a local session without it gets a fresh temporary
    folder; on a cluster a missing setting is an error, since a folder local
    to one machine cannot hold tables that executors elsewhere write and read.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach (for example on the cluster's "
            "shared file system) so that lineage cuts survive lost executors"
        )
    folder = tempfile.mkdtemp(prefix="hydrotidy-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


# Folders of the tables that the running job cut its lineage at; None outside such a job.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def leaves_only_outputs(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Delete the intermediate tables of a writing job once it ends or fails.

    ``job`` takes the session first and returns a short report of what it wrote. The report is written as a table of
    its own, since its plan may still read the intermediate ones. Only folders made by this very call are deleted.
    """

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        made: list[str] = []
        before = _made.set(made)
        try:
            report = cut_lineage(job(spark, *args, **kwargs))
            made.pop()
            return report
        finally:
            _made.reset(before)
            for folder in made:
                path = spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    return run


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and read it back.

    The plan is computed once (an RDD checkpoint would compute it a second
    time to write its files), the lineage ends at the written table, and
    later reads get column pruning and filter pushdown.  A lost executor
    costs a re-read of the table, never a recomputation of what came
    before it.  Each call writes a fresh folder; nothing is overwritten.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made.append(folder)
    df.write.parquet(folder)
    return spark.read.parquet(folder)
