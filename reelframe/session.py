"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or CSV exports
put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor and a restarted driver see
the same files.  Only a local session with no such setting gets a fresh
private folder, created here and registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a session for these jobs should carry.  Adaptive execution sizes
# shuffles at run time, turns small joins into broadcasts after measuring
# them, and splits skewed join partitions (one movie holds a tenth of all
# ratings and tags).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``setCheckpointDir``).  A local session without one gets a new private
    folder; any other session without one is an error, because a
    machine-local folder is not visible to the whole cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="reelframe-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/reelframe/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """``df`` computed once and saved with a reliable checkpoint in the shared folder.

    Used where one small result feeds a plan twice (per-movie statistics
    and the thresholds derived from them): later reads come from the saved
    copy, not from a second pass over the input, and survive lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared folder, which takes a fraction of a checkpoint's disk."""
    path = work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files as they end, so a job of many steps never holds those of all.

    Meant for steps that save their result: running the same DataFrame twice
    inside computes its shuffles twice.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
