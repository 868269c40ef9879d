"""Loading a whole delivery: catalog feed, ratings and tags, each row accounted for.

Run as a standalone job::

    python -m reelframe.plans.delivery STORE DELIVERY_DIR NAME

A store is a folder of tables, each kept as numbered versions: ``catalog``,
``ratings``, ``tags``, ``features``, ``quarantine`` and ``outcomes``.  One load
writes the next version of all of them, ``outcomes`` last.  A version counts
only once its outcomes are there.  So a load that stopped halfway is repeated
from the tables it started with, and a delivery loaded before changes nothing.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators import features, quality
from reelframe.operators.labeling import rating_stats
from reelframe.operators.merge import upsert_catalog
from reelframe.plans.catalog_feed import PARSED_CTE, catalog_feed_upsert
from reelframe.session import RECOMMENDED_CONF, materialize, work_dir
from reelframe.sources import buckets, feed, snapshots, tables

# Tags and ratings from this moment on are the delivery that refreshes a stored feature table.
CUT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
TAG_COLUMNS = ("userId", "movieId", "tag", "timestamp")


def start_store(store: str, movies: DataFrame) -> None:
    """Writes the starting catalog as version 0 of a new store."""
    snapshots.write_version(movies.select("movieId", "title", "genres"), f"{store}/catalog", 0)


def feed_outcomes(lines: DataFrame) -> DataFrame:
    """Every feed line with its parsed fields and ``outcome``: accepted, superseded or why it is malformed."""
    parsed = feed.parse_lines(lines)
    last = feed.records(parsed).groupBy("movieId").agg(F.max("line_no").alias("line_no"))
    kept = last.select("line_no", F.lit("accepted").alias("applied"))
    return parsed.join(kept, "line_no", "left").select(
        *parsed.columns, F.coalesce("reason", "applied", F.lit("superseded")).alias("outcome"))


def rating_outcomes(ratings: DataFrame, catalog: DataFrame, stored: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The latest ratings after the delivery, and each different delivered row with ``rows`` and ``outcome``.

    A row is accepted if the table holds it afterwards: the latest of its
    user and movie, then the larger rating.  Of equal rows one is accepted.
    """
    rows = ratings.groupBy(*quality.RATING_COLUMNS).agg(F.count("*").alias("rows"))
    checked = materialize(quality.classify_ratings(rows, catalog, (*quality.RATING_COLUMNS, "rows")))
    valid = checked.where("reason IS NULL").select(*quality.RATING_COLUMNS)
    latest = materialize(quality.latest_per_pair(valid if stored is None else stored.unionByName(valid), count_name=None))
    winners = latest.withColumn("winner", F.lit(True))
    return latest, one_accepted(checked.join(winners, list(quality.RATING_COLUMNS), "left"), F.col("winner"), "superseded")


def tag_outcomes(tags: DataFrame, catalog: DataFrame, stored: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The distinct tag rows after the delivery, and each different delivered row with ``rows`` and ``outcome``."""
    rows = tags.groupBy(*TAG_COLUMNS).agg(F.count("*").alias("rows"))
    reason = (F.when(F.coalesce("tag", F.lit("")) == "", F.lit("no_text"))
              .when(F.col("in_catalog").isNull(), F.lit("unknown_movie")))
    checked = materialize(rows.join(quality.catalog_keys(catalog), "movieId", "left")
                          .select(*TAG_COLUMNS, "rows", reason.alias("reason")))
    valid = checked.where("reason IS NULL").select(*TAG_COLUMNS)
    table = valid if stored is None else stored.unionByName(valid).distinct()
    return table, one_accepted(checked, F.lit(True), "repeated")


def one_accepted(rows: DataFrame, in_table: Column, other: str) -> DataFrame:
    """``rows`` split by ``outcome``: one copy of each valid row in the table is accepted, other valid copies are ``other``."""
    accepted = F.when(F.col("reason").isNull() & F.coalesce(in_table, F.lit(False)), 1).otherwise(0)
    split = F.array(F.struct(accepted.cast("long").alias("rows"), F.lit("accepted").alias("outcome")),
                    F.struct((F.col("rows") - accepted).alias("rows"), F.coalesce("reason", F.lit(other)).alias("outcome")))
    columns = [c for c in rows.columns if c not in ("rows", "reason", "winner")]
    return rows.select(*columns, F.explode(split).alias("split")).select(*columns, "split.*").where("rows > 0")


def load(spark: SparkSession, store: str, name: str, lines: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Loads the delivery called ``name`` into ``store`` and returns its (table_name, outcome, rows).

    Rejected and replaced rows go to the quarantine with their outcome, each
    different row once with the number of its copies.
    """
    done = snapshots.read_latest(spark, f"{store}/outcomes")
    if done is not None:
        for version in snapshots.committed_versions(spark, f"{store}/outcomes"):
            earlier = snapshots.read_version(spark, f"{store}/outcomes", version)
            if earlier.where(F.col("delivery") == name).limit(1).count():
                return earlier.drop("delivery")
    before = snapshots.latest_version(spark, f"{store}/outcomes") or 0
    version = before + 1

    def stored(table: str) -> DataFrame | None:
        return snapshots.read_version(spark, f"{store}/{table}", before) if before else None

    def write(df: DataFrame, table: str) -> DataFrame:
        snapshots.write_version(df, f"{store}/{table}", version, overwrite=True)
        return snapshots.read_version(spark, f"{store}/{table}", version)

    fed = materialize(feed_outcomes(lines))
    catalog = write(upsert_catalog(snapshots.read_version(spark, f"{store}/catalog", before), feed.records(fed)), "catalog")
    latest, rated = rating_outcomes(ratings, catalog, stored("ratings"))
    applied, tagged = tag_outcomes(tags, catalog, stored("tags"))
    latest, applied = write(latest, "ratings"), write(applied, "tags")
    write(features.feature_table(catalog, applied, latest, materialize(rating_stats(latest))), "features")

    # One shape for the rows of all three tables: their own columns as JSON text.
    shaped = [df.select(F.lit(table).alias("table_name"), "outcome", "rows", F.to_json(F.struct(*columns)).alias("row"))
              for table, df, columns in (("catalog_feed", fed.withColumn("rows", F.lit(1).cast("long")), ("line_no", "line")),
                                         ("ratings", rated, quality.RATING_COLUMNS), ("tags", tagged, TAG_COLUMNS))]
    every = materialize(shaped[0].unionByName(shaped[1]).unionByName(shaped[2]))
    write(every.where("outcome != 'accepted'"), "quarantine")
    outcomes = every.groupBy("table_name", "outcome").agg(F.sum("rows").alias("rows"))
    return write(outcomes.withColumn("delivery", F.lit(name)), "outcomes").drop("delivery")


def load_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the folder's feed, ratings and tags into a new store over its catalog; rows by table and outcome."""
    store = work_dir(spark, "store")
    start_store(store, tables.movies(spark, base_dir))
    return load(spark, store, base_dir, tables.catalog_feed(spark, base_dir), tables.ratings(spark, base_dir),
                tables.tags(spark, base_dir))


def refresh_features(path: str, catalog: DataFrame, tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Brings the feature table stored at ``path`` up to date, rewriting only buckets with an added or changed movie.

    Returns those movies.  A label may change without new rows for its
    movie, because the thresholds move with all ratings.
    """
    table = features.feature_table(catalog, tags, ratings, materialize(rating_stats(ratings)))
    return buckets.update_table(table, path, "movieId")


def refresh_feature_table(spark: SparkSession, base_dir: str, cut: dt.datetime = CUT) -> DataFrame:
    """What the feed and all tags and ratings from ``cut`` on change in a feature table stored before them."""
    movies, tags, ratings = tables.movies(spark, base_dir), tables.tags(spark, base_dir), tables.ratings(spark, base_dir)
    early = F.col("timestamp") < F.lit(cut)
    before = ratings.where(early)
    path = buckets.write_table(
        features.feature_table(movies, tags.where(early), before, materialize(rating_stats(before))),
        work_dir(spark, "stored-features"), "movieId")
    return refresh_features(path, catalog_feed_upsert(spark, base_dir), tags, ratings)


LOAD_DELIVERY_SQL = f"""
WITH {PARSED_CTE},
keys AS (SELECT movieId FROM movies UNION SELECT CAST(f1 AS BIGINT) FROM parsed WHERE reason IS NULL),
f AS (SELECT coalesce(reason, CASE WHEN line_no = max(line_no) OVER (PARTITION BY reason, f1::BIGINT) THEN 'accepted'
                                   ELSE 'superseded' END) AS outcome
      FROM (SELECT line_no, reason, CASE WHEN reason IS NULL THEN f1 END AS f1 FROM parsed)),
r AS (SELECT CASE WHEN rating IS NULL THEN 'null_rating'
                  WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'off_scale'
                  WHEN movieId NOT IN (FROM keys) THEN 'unknown_movie' END AS reason, * FROM ratings),
ro AS (SELECT coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY reason, userId, movieId
                                                            ORDER BY timestamp DESC, rating DESC) = 1
                               THEN 'accepted' ELSE 'superseded' END) AS outcome FROM r),
t AS (SELECT CASE WHEN tag IS NULL OR tag = '' THEN 'no_text'
                  WHEN movieId NOT IN (FROM keys) THEN 'unknown_movie' END AS reason, * FROM tags),
tg AS (SELECT coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY userId, movieId, tag, timestamp) = 1
                               THEN 'accepted' ELSE 'repeated' END) AS outcome FROM t)
SELECT 'catalog_feed' AS table_name, outcome, count(*) AS rows FROM f GROUP BY outcome
UNION ALL SELECT 'ratings', outcome, count(*) FROM ro GROUP BY outcome
UNION ALL SELECT 'tags', outcome, count(*) FROM tg GROUP BY outcome
"""


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Load a delivery into a store of tables.")
    parser.add_argument("store", help="folder of the store; a new one starts with the delivery's movies")
    parser.add_argument("delivery", help="folder with catalog_feed, ratings and tags")
    parser.add_argument("name", help="name of the delivery; a name loaded before changes nothing")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("load-delivery")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if snapshots.latest_version(spark, f"{args.store}/catalog") is None:
        start_store(args.store, tables.movies(spark, args.delivery))
    load(spark, args.store, args.name, tables.catalog_feed(spark, args.delivery), tables.ratings(spark, args.delivery),
         tables.tags(spark, args.delivery)).orderBy("table_name", "outcome").show(100, truncate=False)


if __name__ == "__main__":
    main()
