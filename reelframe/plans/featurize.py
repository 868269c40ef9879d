"""The featurize job: per-movie statistics, labels, multi-hot flags and
the 44-column feature table, plus its CSV export.

Run as a standalone job::

    python -m reelframe.plans.featurize INPUT_DIR OUTPUT_PATH [--files N]

``--files 1`` writes a single CSV part file.

It reads ``movies``, ``tags`` and ``ratings`` from INPUT_DIR and writes
the feature table as CSV with a header row to OUTPUT_PATH, failing before
writing anything if OUTPUT_PATH exists.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelframe.functions.vocab import GENRE_COLUMNS, TAG_COLUMNS, feature_columns
from reelframe.operators import features, labeling
from reelframe.session import RECOMMENDED_CONF, materialize, work_dir
from reelframe.sources import csv as csv_io
from reelframe.sources import tables


def _inputs(spark: SparkSession, base_dir: str):
    return tables.movies(spark, base_dir), tables.tags(spark, base_dir), tables.ratings(spark, base_dir)


def genre_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's genre token list and its length."""
    return features.genre_lists(tables.movies(spark, base_dir))


GENRE_LISTS_SQL = """
SELECT movieId, string_split(genres, '|') AS genres,
       CAST(coalesce(len(string_split(genres, '|')), 0) AS INTEGER) AS gCount
FROM movies
"""


def movie_tag_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tagged movie's distinct tags, sorted, and their number."""
    return features.movie_tag_sets(tables.tags(spark, base_dir))


MOVIE_TAG_SETS_SQL = """
SELECT movieId,
       coalesce(list_sort(list_distinct(list(tag) FILTER (WHERE tag IS NOT NULL))), []::VARCHAR[]) AS tags,
       CAST(count(DISTINCT tag) AS INTEGER) AS tCount
FROM tags GROUP BY movieId
"""


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count of non-null ratings per movieId of ratings."""
    return labeling.rating_stats(tables.ratings(spark, base_dir))


MOVIE_RATING_STATS_SQL = """
SELECT movieId, avg(rating) AS ratingAvg, count(rating) AS ratingCount FROM ratings GROUP BY movieId
"""


def rating_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two label thresholds: mean of per-movie means and of per-movie counts."""
    return labeling.thresholds(labeling.rating_stats(tables.ratings(spark, base_dir)))


RATING_THRESHOLDS_SQL = """
SELECT avg(a) AS avgRating, avg(n)::DOUBLE AS avgCount
FROM (SELECT movieId, avg(rating) AS a, count(rating) AS n FROM ratings GROUP BY movieId)
"""


def saved_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-movie rating stats, computed once and saved in the shared checkpoint folder.

    Labels need the stats twice, once per movie and once for the global
    thresholds; reading the saved copy avoids a second pass over ratings.
    """
    return materialize(labeling.rating_stats(tables.ratings(spark, base_dir)))


def quadrant_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four-class label of every rated movieId."""
    ratings = tables.ratings(spark, base_dir)
    return labeling.quadrant_labels(ratings, saved_rating_stats(spark, base_dir))


_LABELS_CTE = """
stats AS (SELECT movieId, avg(rating) AS a, count(rating) AS n FROM ratings GROUP BY movieId),
thr AS (SELECT avg(a) AS r, avg(n) AS c FROM stats),
labels AS (
  SELECT movieId,
         CASE WHEN n >= c AND a >= r THEN 0.0
              WHEN n >= c AND a < r THEN 1.0
              WHEN n < c AND a >= r THEN 2.0
              ELSE 3.0 END::DOUBLE AS label
  FROM stats, thr)
"""

QUADRANT_LABELS_SQL = "WITH " + _LABELS_CTE + "SELECT movieId, label FROM labels"


def genre_indicator_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's map from distinct genre token to 1.0."""
    return features.genre_indicator_maps(tables.movies(spark, base_dir))


def genre_multi_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """gCount and the 19 genre flags of every movie."""
    return features.genre_flags(tables.movies(spark, base_dir))


def _flag_sql(list_expr: str, columns) -> str:
    return ",\n       ".join(
        f"CASE WHEN coalesce(list_contains({list_expr}, '{term}'), false) THEN 1.0 ELSE 0.0 END::DOUBLE AS \"{name}\""
        for term, name in columns.items())


GENRE_MULTI_HOT_SQL = f"""
SELECT movieId, CAST(coalesce(len(string_split(genres, '|')), 0) AS INTEGER) AS gCount,
       {_flag_sql("string_split(genres, '|')", GENRE_COLUMNS)}
FROM movies
"""


def tag_multi_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """tCount and the 20 tag-term flags of every tagged movie."""
    return features.tag_flags(tables.tags(spark, base_dir))


_TAG_SETS_CTE = """
tag_sets AS (SELECT movieId, list(DISTINCT tag) FILTER (WHERE tag IS NOT NULL) AS tl,
                    CAST(count(DISTINCT tag) AS INTEGER) AS tCount
             FROM tags GROUP BY movieId)
"""

TAG_MULTI_HOT_SQL = f"""
WITH {_TAG_SETS_CTE}
SELECT movieId, tCount,
       {_flag_sql("tl", TAG_COLUMNS)}
FROM tag_sets
"""


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 44-column feature table of the movies with both tags and ratings."""
    return features.feature_table(*_inputs(spark, base_dir), stats=saved_rating_stats(spark, base_dir))


FEATURE_TABLE_SQL = f"""
WITH {_LABELS_CTE}, {_TAG_SETS_CTE}
SELECT m.movieId, m.title, l.label,
       CAST(coalesce(len(string_split(m.genres, '|')), 0) AS INTEGER) AS gCount, t.tCount,
       {_flag_sql("string_split(m.genres, '|')", GENRE_COLUMNS)},
       {_flag_sql("t.tl", TAG_COLUMNS)}
FROM movies m JOIN tag_sets t ON t.movieId = m.movieId JOIN labels l ON l.movieId = m.movieId
"""


def feature_table_dropped_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog movies left out of the feature table, with the reason."""
    return features.dropped_movies(*_inputs(spark, base_dir))


FEATURE_TABLE_DROPPED_MOVIES_SQL = """
SELECT m.movieId, m.title,
       CASE WHEN t.movieId IS NULL AND r.movieId IS NULL THEN 'no_tags_no_ratings'
            WHEN t.movieId IS NULL THEN 'no_tags' ELSE 'no_ratings' END AS reason
FROM movies m
LEFT JOIN (SELECT DISTINCT movieId FROM tags) t ON t.movieId = m.movieId
LEFT JOIN (SELECT DISTINCT movieId FROM ratings) r ON r.movieId = m.movieId
WHERE t.movieId IS NULL OR r.movieId IS NULL
"""


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature-table movies per class."""
    return features.label_distribution(feature_table(spark, base_dir))


LABEL_DISTRIBUTION_SQL = f"""
WITH {_LABELS_CTE}
SELECT l.label, count(*) AS movies
FROM movies m JOIN labels l ON l.movieId = m.movieId
WHERE m.movieId IN (SELECT movieId FROM tags)
GROUP BY l.label
"""


def write_feature_table(spark: SparkSession, base_dir: str, output: str, files: int | None = None) -> str:
    """Builds the feature table and writes it as CSV; fails if ``output`` exists.

    By default every task writes its own part file; ``files=1`` gives a
    single file, at the cost of one writer task for the whole table.
    """
    if tables.exists(spark, output):
        raise FileExistsError(f"{output} exists")
    csv_io.write_csv(feature_table(spark, base_dir), output, files=files)
    return output


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a written feature table back with the header and inferred types."""
    return csv_io.read_csv(spark, path).select(*[f"`{c}`" for c in feature_columns()])


def feature_table_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table after a CSV write and an inferring read, as the search job sees it."""
    out = write_feature_table(spark, base_dir, work_dir(spark, "feature-table") + "/features.csv")
    return read_feature_table(spark, out)


FEATURE_TABLE_CSV_ROUNDTRIP_SQL = f"""
SELECT CAST(movieId AS INTEGER) AS movieId, nullif(title, '') AS title, label, gCount, tCount,
       {", ".join(f'"{c}"' for c in list(GENRE_COLUMNS.values()) + list(TAG_COLUMNS.values()))}
FROM ({FEATURE_TABLE_SQL})
"""


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Write the movie feature table as CSV.")
    parser.add_argument("input_dir", help="folder with movies, tags and ratings Parquet tables")
    parser.add_argument("output", help="new folder for the CSV output; must not exist")
    parser.add_argument("--files", type=int, default=0,
                        help="number of CSV part files (default 0: one per task)")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("featurize")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    write_feature_table(spark, args.input_dir, args.output, files=args.files or None)


if __name__ == "__main__":
    main()
