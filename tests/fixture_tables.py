"""A small hand-computed catalog, tag and rating delivery.

The rows are made up for the tests.  They cover ties at the label
thresholds, keys missing from the catalog, repeated rows, nulls, case
variants and names that collide with genre columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

MOVIES = [
    (1, "Alpha, The (1995)", "Drama|Comedy"),
    (2, "Beta (2001)", "Crime|Sci-Fi|Crime"),
    (3, "Gamma", "Unlisted"),
    (4, "Delta 3000", "Action"),
    (5, "Epsilon (1999)", "Drama"),
    (6, "Zeta (2010)", "Drama|War"),
    (7, "Eta (2020)", None),
]

TAGS = [
    (1, "funny"), (1, "funny"), (1, "Funny"), (1, "dark comedy"),
    (2, "crime"), (2, "sci-fi"),
    (3, None),
    (4, "dark"),
    (6, "politics"),
    (7, "quirky"),
    (99, "slow"), (99, "slow"), (99, "slow"),
]

RATINGS = [
    (1, 5.0), (1, 4.0),
    (2, 1.0), (2, 2.0), (2, 1.5), (2, 1.5), (2, 1.5),
    (3, 3.0),
    (4, 2.0),
    (5, 4.0), (5, 4.0), (5, 4.0),
    (7, None),
]

T0 = dt.datetime(2020, 1, 1)


def movies(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MOVIES, "movieId bigint, title string, genres string")


def tags(spark: SparkSession) -> DataFrame:
    rows = [(100 + i, m, t, T0 + dt.timedelta(seconds=i)) for i, (m, t) in enumerate(TAGS)]
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, tag string, timestamp timestamp")


def ratings(spark: SparkSession) -> DataFrame:
    rows = [(200 + i, m, r, T0 + dt.timedelta(days=i)) for i, (m, r) in enumerate(RATINGS)]
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp timestamp")


def write_tables(spark: SparkSession, folder: str) -> str:
    """Writes the three tables as a data folder of Parquet tables."""
    movies(spark).write.parquet(f"{folder}/movies.parquet")
    tags(spark).write.parquet(f"{folder}/tags.parquet")
    ratings(spark).write.parquet(f"{folder}/ratings.parquet")
    return folder
