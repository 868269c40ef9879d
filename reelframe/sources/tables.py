"""Loading the movie tables from a folder of Parquet tables.

A data folder holds one Parquet table per name (``movies.parquet``,
``ratings.parquet``, ``tags.parquet``, ``catalog_feed.parquet``), each a
file or a directory of part files; the first three may be CSV exports
(``movies.csv``, ...) instead.  Loading is lazy: Spark only lists the
files, and column pruning and filters reach the scan later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.sources import csv

MOVIES = "movies"
RATINGS = "ratings"
TAGS = "tags"
CATALOG_FEED = "catalog_feed"

CSV_READERS = {MOVIES: csv.read_movies_csv, RATINGS: csv.read_ratings_csv, TAGS: csv.read_tags_csv}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether any storage that Spark reaches has ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder: NAME.parquet or, where only that exists, NAME.csv."""
    path, text = table_path(base_dir, name), f"{base_dir.rstrip('/')}/{name}.csv"
    if name in CSV_READERS and not exists(spark, path) and exists(spark, text):
        return CSV_READERS[name](spark, text)
    return spark.read.parquet(path)


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, MOVIES)


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, RATINGS)


def tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, TAGS)


def catalog_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, CATALOG_FEED)
