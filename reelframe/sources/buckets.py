"""Keyed tables in which only the changed parts are rewritten.

Rows are partitioned by a hash of their key, with one file for each bucket.
An update compares the new rows with the stored ones and overwrites just the
buckets that hold a difference, so its writes follow the changes and not the
size of the table.  Repeating an update finds no difference and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.session import materialize

BUCKETS = 64
BUCKET = "bucket"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_table(df: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> str:
    """Writes ``df`` as a new bucketed table; fails if it exists."""
    _write(df.withColumn(BUCKET, bucket_of(key, buckets)), path, "errorifexists")
    return path


def read_table(df_like: DataFrame, path: str) -> DataFrame:
    """The stored rows, with the columns of ``df_like``."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df_like.schema)
    return df_like.sparkSession.read.schema(f"{fields}, {BUCKET} int").parquet(path).drop(BUCKET)


def differences(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key, change, changed_columns) of rows of ``new`` that ``stored`` lacks ('added') or holds otherwise ('changed').

    Null equals null.  ``changed_columns`` follows the column order of ``new``.
    """
    values = [c for c in new.columns if c != key]
    old = stored.select(F.col(key).alias("_key"), F.struct(*[F.col(f"`{c}`") for c in values]).alias("_old"))
    both = new.join(old, F.col(key) == F.col("_key"), "left")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"`{c}`").eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in values]))
    none = F.array().cast("array<string>")
    added = F.col("_key").isNull()
    return both.select(key, F.when(added, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
                       F.when(added, none).otherwise(changed).alias("changed_columns")).where(
                           (F.col("change") == "added") | (F.size("changed_columns") > 0))


def update_table(new: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Brings the table at ``path`` to the rows of ``new`` and returns their differences from before.

    Rows that ``new`` lacks are not looked for: a table only grows or
    changes.  The touched buckets, at most ``buckets`` numbers, are all that
    reaches the driver.
    """
    new = materialize(new)
    changes = materialize(differences(read_table(new, path), new, key))
    touched = [r[0] for r in changes.select(bucket_of(key, buckets)).distinct().collect()]
    if touched:
        _write(new.withColumn(BUCKET, bucket_of(key, buckets)).where(F.col(BUCKET).isin(touched)), path, "overwrite")
    return changes


def _write(df: DataFrame, path: str, mode: str) -> None:
    # Dynamic overwriting leaves all partitions alone that the rows don't fall into.
    (df.repartition(BUCKET).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))
