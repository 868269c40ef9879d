"""The exploration job and its single reports over a data folder.

Run the whole job as a standalone program::

    python -m reelframe.plans.exploration INPUT_DIR

It prints the report table: movie count, schema, previews, title lengths,
the four-digit title count, genre frequencies and the most tagged titles.

Each function takes a session and a data folder and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables named ``movies``, ``tags`` and ``ratings``; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelframe.operators import explore
from reelframe.session import RECOMMENDED_CONF
from reelframe.sources import tables


def movie_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of catalog rows."""
    return explore.row_count(tables.movies(spark, base_dir))


MOVIE_COUNT_SQL = "SELECT count(*) AS n_movies FROM movies"


def preview_movies(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n catalog rows with the smallest movieId."""
    return explore.preview(tables.movies(spark, base_dir), n)


PREVIEW_MOVIES_SQL = "SELECT movieId, title, genres FROM movies ORDER BY movieId LIMIT 20"


def title_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each title's length in code points."""
    return explore.title_lengths(tables.movies(spark, base_dir))


TITLE_LENGTHS_SQL = "SELECT movieId, title, CAST(length(title) AS INTEGER) AS title_length FROM movies"


def longest_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """The movie with the longest title, ties to the smallest movieId."""
    return explore.longest_title(tables.movies(spark, base_dir))


LONGEST_TITLE_SQL = """
SELECT movieId, title, CAST(length(title) AS INTEGER) AS title_length
FROM movies WHERE title IS NOT NULL
ORDER BY length(title) DESC, movieId ASC LIMIT 1
"""


def titles_with_four_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies whose title holds four consecutive digits anywhere."""
    return explore.four_digit_titles(tables.movies(spark, base_dir))


TITLES_WITH_FOUR_DIGITS_SQL = """
SELECT movieId, title FROM movies WHERE regexp_matches(title, '[0-9]{4}')
"""


def genre_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per genre token with its 1-based position."""
    return explore.tokens(tables.movies(spark, base_dir))


GENRE_TOKENS_SQL = """
SELECT movieId, CAST(pos AS INTEGER) AS position, toks[pos] AS genre
FROM (SELECT movieId, string_split(genres, '|') AS toks FROM movies WHERE genres IS NOT NULL) m,
     LATERAL (SELECT unnest(generate_series(1, len(m.toks))) AS pos) p
"""


def genre_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre token counts, most frequent first."""
    return explore.genre_frequency(tables.movies(spark, base_dir))


GENRE_FREQUENCY_SQL = """
SELECT genre, count(*) AS count
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
GROUP BY genre ORDER BY count DESC, genre ASC
"""


def tag_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag rows per movieId of tags."""
    return explore.key_counts(tables.tags(spark, base_dir))


TAG_ROW_COUNTS_SQL = "SELECT movieId, count(*) AS tag_rows FROM tags GROUP BY movieId"


def most_tagged_movies(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Titles of the k movies with the most tag rows, cut before the catalog lookup."""
    return explore.most_tagged(tables.tags(spark, base_dir), tables.movies(spark, base_dir), k)


MOST_TAGGED_MOVIES_SQL = """
SELECT t.movieId, m.title, t.tag_rows
FROM (SELECT movieId, count(*) AS tag_rows FROM tags GROUP BY movieId
      ORDER BY tag_rows DESC, movieId ASC LIMIT 3) t
JOIN movies m ON m.movieId = t.movieId
ORDER BY t.tag_rows DESC, t.movieId
"""


def tag_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact tag text, most applied first."""
    return explore.tag_frequency(tables.tags(spark, base_dir))


TAG_FREQUENCY_SQL = """
SELECT tag, count(*) AS rows FROM tags WHERE tag IS NOT NULL
GROUP BY tag ORDER BY rows DESC, tag ASC
"""


def explore_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole exploration job as one report table."""
    return explore.exploration_report(tables.movies(spark, base_dir), tables.tags(spark, base_dir))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Exploration report of a movie data folder.")
    parser.add_argument("input_dir", help="folder with movies and tags Parquet tables")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("explore")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    # Rows stream to the console one partition at a time; the genre section grows with the data.
    for row in explore_catalog(spark, args.input_dir).toLocalIterator():
        position = "" if row["position"] is None else row["position"]
        print(f"{row['section']}\t{position}\t{row['name']}\t{row['value']}")


if __name__ == "__main__":
    main()
