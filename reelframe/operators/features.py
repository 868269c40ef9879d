"""Feature engineering: genre lists, tag sets, indicator maps, multi-hot
flags and the 44-column movie feature table.

Genre features come from one row's own genres string, so they are pure
projections.  Tag features need every tag row of a movie; they are built
in two aggregation steps: first the distinct (movieId, tag) pairs, whose
shuffle spreads a hot movie over many tasks, then one row per movie from
those pairs, with partial aggregation map-side.  No per-movie array is
built unless the output asks for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.columns import equals_flag, flag, indicator_map, split_literal, token_count
from reelframe.functions.vocab import GENRE_COLUMNS, TAG_COLUMNS
from reelframe.operators.labeling import quadrant_labels


def genre_lists(movies: DataFrame, sep: str = "|") -> DataFrame:
    """movieId, genres as an ordered token list (null stays null) and gCount."""
    return movies.select("movieId", split_literal("genres", sep).alias("genres")).withColumn(
        "gCount", token_count("genres"))


def genre_indicator_maps(movies: DataFrame) -> DataFrame:
    """movieId and genre_map, a map from each distinct genre token to 1.0."""
    return genre_lists(movies).select("movieId", indicator_map("genres").alias("genre_map"))


def genre_flags(movies: DataFrame, vocab=GENRE_COLUMNS, keep=("movieId",)) -> DataFrame:
    """``keep`` columns, gCount and one 0/1 column per vocabulary genre (exact match)."""
    lists = split_literal("genres")
    return movies.select(
        *keep, token_count(lists).alias("gCount"),
        *[flag(lists, term).alias(name) for term, name in vocab.items()])


def distinct_tag_pairs(tags: DataFrame) -> DataFrame:
    """The distinct (movieId, tag) pairs of tags; a null tag is kept as a pair."""
    return tags.select("movieId", "tag").distinct()


def movie_tag_sets(tags: DataFrame) -> DataFrame:
    """movieId, its distinct non-null tags sorted by code point, and tCount."""
    return (distinct_tag_pairs(tags).groupBy("movieId")
            .agg(F.array_sort(F.collect_list("tag")).alias("tags"))
            .withColumn("tCount", F.array_size("tags")))


def tag_flags(tags: DataFrame, vocab=TAG_COLUMNS) -> DataFrame:
    """movieId, tCount and one 0/1 column per vocabulary tag term.

    tCount counts distinct non-null tags; a movie whose tags are all null
    keeps its row with tCount 0.
    """
    pairs = distinct_tag_pairs(tags)
    return pairs.groupBy("movieId").agg(
        F.count("tag").cast("int").alias("tCount"),
        *[F.max(equals_flag("tag", term)).alias(name) for term, name in vocab.items()])


def feature_table(movies: DataFrame, tags: DataFrame, ratings: DataFrame,
                  stats: DataFrame | None = None) -> DataFrame:
    """The 44-column feature table: one row per movie with tag rows and rating rows.

    Labels use thresholds over all ratings, including movieIds the joins
    later drop.  All three inputs are reduced to one row per movieId
    before the inner joins, so the joins never see a hot key twice.
    ``stats`` may pass the per-movie rating stats computed once.
    """
    genres = genre_flags(movies, keep=("movieId", "title"))
    tag_side = tag_flags(tags)
    labels = quadrant_labels(ratings, stats)
    joined = genres.join(tag_side, "movieId", "inner").join(labels, "movieId", "inner")
    return joined.select(
        "movieId", "title", "label", "gCount", "tCount",
        *GENRE_COLUMNS.values(), *TAG_COLUMNS.values())


def unrated_features(movies: DataFrame, tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """movieId, title, the genre features and tCount of the movies without a ratings row; untagged ones have tCount 0."""
    waiting = movies.join(ratings.select("movieId").distinct(), "movieId", "left_anti")
    counts = distinct_tag_pairs(tags).groupBy("movieId").agg(F.count("tag").cast("int").alias("tCount"))
    return (genre_flags(waiting, keep=("movieId", "title")).join(counts, "movieId", "left")
            .withColumn("tCount", F.coalesce("tCount", F.lit(0))))


def dropped_movies(movies: DataFrame, tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog movies the feature table leaves out, with the reason.

    A movie is kept when it has a tags row and a ratings row, whatever
    their values, so presence is tested on keys alone.
    """
    tagged = tags.select("movieId").distinct().withColumn("has_tags", F.lit(True))
    rated = ratings.select("movieId").distinct().withColumn("has_ratings", F.lit(True))
    both = (movies.select("movieId", "title")
            .join(tagged, "movieId", "left").join(rated, "movieId", "left"))
    t = F.coalesce(F.col("has_tags"), F.lit(False))
    r = F.coalesce(F.col("has_ratings"), F.lit(False))
    reason = (F.when(~t & ~r, F.lit("no_tags_no_ratings"))
              .when(~t, F.lit("no_tags"))
              .when(~r, F.lit("no_ratings")))
    return both.select("movieId", "title", reason.alias("reason")).where(F.col("reason").isNotNull())


def label_distribution(features: DataFrame) -> DataFrame:
    """Rows of the feature table per label."""
    return features.groupBy("label").agg(F.count(F.lit(1)).alias("movies"))
