"""Keyed tables kept as numbered snapshots in a folder.

Each version of a table is a complete Parquet table in ``ROOT/v=<n>``;
Spark writes the ``_SUCCESS`` marker only when the whole write job
commits, so a version without it is ignored and rewritten.  Readers take
the highest committed version.  Writing version n twice is allowed only
through ``overwrite=True``; merges use it to make a replayed batch
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:09d}"


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    marker, fs = _fs(spark, f"{version_path(root, version)}/_SUCCESS")
    return fs.exists(marker)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files under ``path``."""
    p, fs = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def committed_versions(spark: SparkSession, root: str, after: int = -1) -> list[int]:
    """The committed version numbers above ``after`` under ``root``, ascending."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and int(name[2:]) > after:
            if is_committed(spark, root, int(name[2:])):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None for an empty table."""
    v = latest_version(spark, root)
    return None if v is None else read_version(spark, root, v)


def write_version(df: DataFrame, root: str, version: int, overwrite: bool = False) -> str:
    """Writes ``df`` as version ``version``; fails if it exists unless ``overwrite``."""
    path = version_path(root, version)
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return path
