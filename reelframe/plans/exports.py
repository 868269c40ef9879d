"""CSV exports of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.session import work_dir
from reelframe.sources import csv as csv_io
from reelframe.sources import tables


def export_movies(movies: DataFrame, folder: str) -> str:
    """Writes the catalog as exactly one CSV data file with a header into the new ``folder``.

    Fails before writing if ``folder`` exists.  The single file comes from
    one final write task; everything before it stays parallel.
    """
    csv_io.write_csv(movies.select("movieId", "title", "genres"), folder, files=1)
    return folder


def read_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """A CSV folder read back with its header and every column as a string."""
    return spark.read.options(header=True, inferSchema=False, **csv_io.QUOTING).csv(folder)


def movies_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog exported as one CSV file, read back as text."""
    folder = export_movies(tables.movies(spark, base_dir), work_dir(spark, "movies-export") + "/movies")
    return read_as_text(spark, folder)


MOVIES_CSV_EXPORT_SQL = """
SELECT CAST(movieId AS VARCHAR) AS movieId, nullif(title, '') AS title, nullif(genres, '') AS genres
FROM movies
"""
