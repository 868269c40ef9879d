"""Upserts: folding keyed records into a keyed table.

The newest record per key is picked with a max over a struct whose first
field orders the records (a line number or a timestamp), in one hash
aggregate with partial results map-side.  Applying a set of records is
idempotent: applying it again to the result picks the same winners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_record_per_key(records: DataFrame, key: str, order: str, values) -> DataFrame:
    """Per key, the values of the record with the largest ``order``."""
    w = F.max(F.struct(order, *values)).alias("w")
    return records.groupBy(key).agg(w).select(key, *[F.col(f"w.{v}").alias(v) for v in values],
                                             F.col(f"w.{order}").alias(order))


def record_history(records: DataFrame, key: str, order: str, block_size: int = 1 << 16) -> DataFrame:
    """Every record with ``replaced_by``: the ``order`` of the next record of its key, null for the newest.

    ``order`` must be a unique integer column (a line number).  A key may
    hold a large share of all records, so records are cut into blocks of
    ``block_size`` consecutive order values: the next record inside a
    (key, block) group comes from a window over at most ``block_size``
    rows, and the last record of a group takes the first order of the
    key's next non-empty block, from a window over one row per (key,
    block).  No task ever holds all records of one key.
    """
    blocked = records.withColumn("_block", F.expr(f"`{order}` div {int(block_size)}"))
    inside = Window.partitionBy(key, "_block").orderBy(order)
    stepped = blocked.select("*", F.lead(order).over(inside).alias("_next"),
                             (F.row_number().over(inside) == 1).alias("_head"))
    # Block heads: the row_number filter is cut map-side, so one row per (key, block) and task is shuffled.
    across = Window.partitionBy("_key").orderBy("_fblock")
    following = (stepped.where("_head")
                 .select(F.col(key).alias("_key"), F.col("_block").alias("_fblock"), F.col(order).alias("_first"))
                 .select("_key", "_fblock", F.lead("_first").over(across).alias("_after")))
    # A null key is one key, as in groupBy, hence the null-safe match.
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_fblock"))
    return (stepped.join(following, same, "left")
            .select(*records.columns, F.coalesce("_next", "_after").alias("replaced_by")))


def upsert_catalog(catalog: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Merges feed records into a catalog: the last record per movieId replaces or adds a row.

    Output: movieId, title, genres and source ('feed' when the values come
    from a record, else 'catalog').  Rows without records are unchanged, and
    keep the source they have from earlier merges.
    """
    source = F.col("source") if "source" in catalog.columns else F.lit(None).cast("string")
    latest = last_record_per_key(feed_records, "movieId", "line_no", ["title", "genres"]).select(
        "movieId", F.col("title").alias("f_title"), F.col("genres").alias("f_genres"),
        F.lit(True).alias("from_feed"))
    merged = catalog.select("movieId", "title", "genres", source.alias("source")).join(latest, "movieId", "full_outer")
    fed = F.coalesce(F.col("from_feed"), F.lit(False))
    return merged.select(
        "movieId",
        F.when(fed, F.col("f_title")).otherwise(F.col("title")).alias("title"),
        F.when(fed, F.col("f_genres")).otherwise(F.col("genres")).alias("genres"),
        F.when(fed, F.lit("feed")).otherwise(F.coalesce("source", F.lit("catalog"))).alias("source"))
