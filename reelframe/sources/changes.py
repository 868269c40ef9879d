"""Keyed tables kept as the rows that each update brought.

Version n of a table adds the folder ``ROOT/v=<n>`` with the new rows of the
keys it changes, so an update writes as much as it changes, whatever the size
of the table.  Readers take each key's newest rows.  Once the changes outgrow
the table (``FOLD_BYTES`` times its size, or ``FOLD_VERSIONS`` folders), they
are folded into a whole table in ``ROOT/whole/v=<n>``, where reading then
starts.  As with snapshots, a folder counts from its ``_SUCCESS`` marker on.

A table remembers the ``order`` columns it was written with, in the metadata of
these columns.  The rows have no column called ``v``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.sources import snapshots

FOLD_BYTES = 4
FOLD_VERSIONS = 256
ORDER = "reelframe.order"


def _folders(spark: SparkSession, root: str) -> tuple[int | None, list[int]]:
    """The version of the newest whole table, if any, and the versions of the changes since."""
    whole = snapshots.latest_version(spark, f"{root}/whole")
    return whole, snapshots.committed_versions(spark, root, after=-1 if whole is None else whole)


def _read(spark: SparkSession, root: str, versions: list[int]) -> DataFrame:
    # With a base path, the version in each folder's name becomes the column v.
    return spark.read.option("basePath", root).parquet(*[snapshots.version_path(root, v) for v in versions])


def _marked(rows: DataFrame, order) -> DataFrame:
    """``rows`` whose ``order`` columns carry their place in the order as metadata, which Parquet files keep."""
    for place, name in enumerate(order):
        rows = rows.withMetadata(name, {ORDER: place})
    return rows


def _remembered_order(rows: DataFrame) -> list[str]:
    marked = [f for f in rows.schema if ORDER in f.metadata]
    return [f.name for f in sorted(marked, key=lambda f: f.metadata[ORDER])]


def read_table(spark: SparkSession, root: str, keys, order=()) -> DataFrame | None:
    """The current rows of the table, or None before its first version.

    Per key, the rows with the largest ``order`` columns win (null is
    smallest), and of equal ones those of the latest version.  Without
    ``order``, the columns that the table was written with count.  Null is a
    key like any other.
    """
    whole, since = _folders(spark, root)
    if whole is None and not since:
        return None
    parts = ([] if whole is None else [_read(spark, f"{root}/whole", [whole])]) + ([_read(spark, root, since)] if since else [])
    if len(parts) == 1 and len(since) < 2:
        return parts[0].drop("v")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    order = order or _remembered_order(parts[-1])
    newest = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in (*order, "v")])
    return rows.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank", "v")


def write_changes(rows: DataFrame, root: str, version: int, keys, order=()) -> None:
    """Adds ``rows``, all rows of the keys they hold, as ``version``; replaces an unfinished attempt at it."""
    snapshots.write_version(_marked(rows, order), root, version, overwrite=True)
    spark = rows.sparkSession
    whole, since = _folders(spark, root)
    sizes = [snapshots.folder_bytes(spark, snapshots.version_path(root, v)) for v in since]
    if whole is not None:
        sizes.insert(0, snapshots.folder_bytes(spark, snapshots.version_path(f"{root}/whole", whole)))
    if sum(sizes[1:]) > FOLD_BYTES * sizes[0] or len(sizes) > FOLD_VERSIONS:
        snapshots.write_version(read_table(spark, root, keys, order), f"{root}/whole", version, overwrite=True)


def write_difference(table: DataFrame, root: str, version: int, keys) -> None:
    """Brings the stored table to the rows of ``table``, writing only keys with a new or different row.

    Keys that ``table`` lacks stay as they are stored.  A version that is
    already written stays as it is.  ``table`` is computed once, in a job of
    its own, so no task holds the sorts and aggregates of both the
    computation and the comparison.
    """
    if snapshots.is_committed(table.sparkSession, root, version):
        return
    stored = read_table(table.sparkSession, root, keys)
    if stored is None:
        write_changes(table, root, version, keys)
        return
    table = table.persist()
    try:
        table.count()
        changed = table.exceptAll(stored.select(*table.columns))
        write_changes(rows_of(table, changed, keys), root, version, keys)
    finally:
        table.unpersist()


def rows_of(table: DataFrame, other: DataFrame, keys) -> DataFrame:
    """The rows of ``table`` whose keys occur in ``other``; null matches null."""
    wanted = other.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return table.join(wanted, same, "left_semi")
