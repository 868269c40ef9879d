"""Structured Streaming jobs over file streams of ratings, tags and feed lines.

Every job reads new Parquet files of a folder as micro-batches
(``maxFilesPerTrigger`` files each), keeps its running state in Spark's
state store where an aggregate carries it, and adds the rows that each
batch changes to a keyed table through an exactly-once ``foreachBatch``
sink.  What a batch writes follows the batch, not the table.  Offsets and
state live in the job's checkpoint folder, so a stopped job restarts where
it left off, without losing or double-counting rows.

Each ``run_*`` function starts the query and, with the default
``available_now=True``, processes everything present and returns when
caught up; with ``available_now=False`` it returns the running query.
Read the current output with ``changes.read_table`` on the output folder
and its key, where the function names no other way.  No stateful aggregate
here has a watermark: late rows must still update their movie or month, and
no state row grows with its key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelframe.functions.columns import utc_month_start
from reelframe.functions.vocab import GENRE_COLUMNS, TAG_COLUMNS
from reelframe.operators import explore, features, labeling, quality
from reelframe.operators.merge import last_record_per_key, upsert_catalog
from reelframe.sources import changes, feed, snapshots
from reelframe.streaming.sinks import keyed_sink, write_batch

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("timestamp", T.TimestampType())])
TAGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("movieId", T.LongType()),
    T.StructField("tag", T.StringType()), T.StructField("timestamp", T.TimestampType())])
FEED_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """New Parquet files under ``path`` as a stream, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _start(df: DataFrame, handler, checkpoint: str, mode: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streaming_rating_stats(ratings: DataFrame) -> DataFrame:
    """Running ratingAvg and ratingCount per movieId of a ratings stream."""
    return labeling.rating_stats(ratings)


def run_rating_stats(spark: SparkSession, source: str, output: str, checkpoint: str,
                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keeps per-movie rating stats at ``output``; each batch replaces the movies it changed."""
    stats = streaming_rating_stats(file_stream(spark, source, RATINGS_SCHEMA, files_per_batch))
    return _start(stats, keyed_sink(output, ["movieId"]), checkpoint, "update",
                  available_now, "rating_stats")


def run_quadrant_labels(spark: SparkSession, source: str, output: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keeps the four-class labels at ``output/labels``, recomputed when thresholds move.

    The per-movie stats are kept in ``output/stats``; after every batch the
    labels of all movies are derived again from them, since a new rating
    moves both global thresholds, and those that changed are written.
    """
    def relabel(stats: DataFrame, version: int) -> None:
        labels = labeling.with_labels(stats).select("movieId", "label")
        changes.write_difference(labels, f"{output}/labels", version, ["movieId"])

    stats = streaming_rating_stats(file_stream(spark, source, RATINGS_SCHEMA, files_per_batch))
    return _start(stats, keyed_sink(f"{output}/stats", ["movieId"], after=relabel),
                  checkpoint, "update", available_now, "quadrant_labels")


def run_tag_sets(spark: SparkSession, source: str, output: str, checkpoint: str,
                 files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keeps each movie's distinct tags (sorted) and tCount at ``output/sets``.

    The state holds one row per distinct (movieId, tag) pair.  New pairs are
    kept in ``output/pairs``, from which the sets of their movies are built.
    """
    def rebuild(pairs: DataFrame, version: int) -> None:
        new = snapshots.read_version(spark, f"{output}/pairs", version)
        sets = features.movie_tag_sets(changes.rows_of(pairs, new, ["movieId"]))
        changes.write_difference(sets, f"{output}/sets", version, ["movieId"])

    pairs = file_stream(spark, source, TAGS_SCHEMA, files_per_batch).select("movieId", "tag").dropDuplicates()
    return _start(pairs, keyed_sink(f"{output}/pairs", ["movieId", "tag"], after=rebuild), checkpoint, "append",
                  available_now, "tag_sets")


def run_most_tagged(spark: SparkSession, source: str, movies: DataFrame, output: str, checkpoint: str,
                    k: int = 3, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keeps per-movie tag row counts at ``output/counts`` and the top-k titles at ``output/top``.

    The complete top list is derived again after every batch from the
    merged counts and the static catalog.
    """
    def top(counts: DataFrame, version: int) -> None:
        snapshots.write_version(explore.top_k_lookup(counts, movies, "tag_rows", k),
                                f"{output}/top", version, overwrite=True)

    tags = file_stream(spark, source, TAGS_SCHEMA, files_per_batch)
    counts = explore.key_counts(tags)
    return _start(counts, keyed_sink(f"{output}/counts", ["movieId"], after=top),
                  checkpoint, "update", available_now, "most_tagged")


def run_monthly_rating_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                              files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keeps ratings per UTC calendar month (rows, mean of non-null stars) at ``output``.

    Late rows update their own month: the month state has no watermark,
    and there is one state row per month of the time span.
    """
    ratings = file_stream(spark, source, RATINGS_SCHEMA, files_per_batch)
    months = ratings.groupBy(utc_month_start(F.col("timestamp")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    return _start(months, keyed_sink(output, ["month_start"]), checkpoint, "update",
                  available_now, "monthly_rating_counts")


STATE_KEYS = ["movieId", "is_tag", "tag"]


def _movie_state(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Running rows over both streams: one per distinct (movieId, tag) pair and one with each movie's rating stats."""
    t = tags.select("movieId", F.lit(True).alias("is_tag"), "tag", F.lit(None).cast("double").alias("rating"))
    r = ratings.select("movieId", F.lit(False).alias("is_tag"), F.lit(None).cast("string").alias("tag"), "rating")
    return t.unionByName(r).where(F.col("movieId").isNotNull()).groupBy(*STATE_KEYS).agg(
        F.avg("rating").alias("ratingAvg"), F.count("rating").alias("ratingCount"))


def features_from_state(state: DataFrame, movies: DataFrame) -> DataFrame:
    """The 44-column feature table from the streaming state and the catalog."""
    stats = state.where(~F.col("is_tag")).select("movieId", "ratingAvg", "ratingCount")
    return features.feature_table(movies, state.where("is_tag"), ratings=None, stats=stats)


def run_feature_table(spark: SparkSession, tags_source: str, ratings_source: str, movies: DataFrame,
                      output: str, checkpoint: str, files_per_batch: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Keeps the feature table at ``output/features``; every batch writes the movies whose features changed.

    Both streams feed one aggregate; its changed rows are kept in
    ``output/state``, from which labels (with thresholds over all rated
    movies), counts and flags are derived.
    """
    def derive(state: DataFrame, version: int) -> None:
        changes.write_difference(features_from_state(state, movies), f"{output}/features", version, ["movieId"])

    state = _movie_state(file_stream(spark, tags_source, TAGS_SCHEMA, files_per_batch),
                         file_stream(spark, ratings_source, RATINGS_SCHEMA, files_per_batch))
    return _start(state, keyed_sink(f"{output}/state", STATE_KEYS, after=derive),
                  checkpoint, "update", available_now, "feature_table")


def run_ratings_quarantine(spark: SparkSession, source: str, movies: DataFrame, output: str,
                           checkpoint: str, files_per_batch: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Routes each streamed rating once: valid rows to ``output/valid``, invalid ones with
    their reason to ``output/quarantine``."""
    def route(batch: DataFrame, batch_id: int) -> None:
        classified = quality.classify_ratings(batch, movies).persist()
        try:
            write_batch(classified.where(F.col("reason").isNull()).drop("reason"),
                        f"{output}/valid", batch_id)
            write_batch(classified.where(F.col("reason").isNotNull()), f"{output}/quarantine", batch_id)
        finally:
            classified.unpersist()

    ratings = file_stream(spark, source, RATINGS_SCHEMA, files_per_batch)
    return _start(ratings, route, checkpoint, "append", available_now, "ratings_quarantine")


def run_ratings_latest(spark: SparkSession, source: str, movies: DataFrame, output: str,
                       checkpoint: str, files_per_batch: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Upserts each user's latest valid rating per movie into the keyed table at ``output``.

    The table is the running state: each batch adds its latest rating per
    pair, and the larger (timestamp, rating) wins when the table is read, so
    a re-delivered or older row changes nothing.  No second copy of all
    pairs is held in the memory of a state store.
    """
    sink = keyed_sink(output, ["userId", "movieId"], order=["timestamp", "rating"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        sink(quality.ratings_latest(batch, movies).select(*quality.RATING_COLUMNS), batch_id)

    ratings = file_stream(spark, source, RATINGS_SCHEMA, files_per_batch)
    return _start(ratings, merge, checkpoint, "append", available_now, "ratings_latest")


def seed_feed_catalog(movies: DataFrame, output: str) -> None:
    """Writes the starting catalog to ``output/catalog``."""
    snapshots.write_version(movies.select("movieId", "title", "genres"), f"{output}/catalog", 0)


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    """The starting catalog with the feed records kept at ``output`` applied to it."""
    records = changes.read_table(spark, f"{output}/records", ["movieId"], ["line_no"])
    if records is None:
        records = spark.createDataFrame([], "movieId bigint, title string, genres string, line_no bigint")
    return upsert_catalog(snapshots.read_version(spark, f"{output}/catalog", 0), records)


def run_catalog_upsert(spark: SparkSession, source: str, output: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keeps each movie's last feed record at ``output/records`` and writes rejected lines
    with their reason to ``output/quarantine``.

    The record with the largest line_no wins, so batches may arrive in any
    order.  ``read_catalog`` gives the resulting catalog.
    """
    sink = keyed_sink(f"{output}/records", ["movieId"], order=["line_no"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_lines(batch).persist()
        try:
            write_batch(feed.rejects(parsed), f"{output}/quarantine", batch_id)
            sink(last_record_per_key(feed.records(parsed), "movieId", "line_no", ["title", "genres"]), batch_id)
        finally:
            parsed.unpersist()

    lines = file_stream(spark, source, FEED_SCHEMA, files_per_batch)
    return _start(lines, apply, checkpoint, "append", available_now, "catalog_upsert")
