"""CSV scans, schema discovery and exports.

Reading and writing use double quotes for quoting and a doubled quote
inside a quoted field (``escape='"'``).  Spark's default escape is a
backslash, which lets a field holding both a doubled quote and a comma
shift every later column; the doubled-quote convention is what CSV
producers write, so it is the default here and can be overridden.

Writes keep leading and trailing spaces (Spark trims them by default)
and fail if the target exists unless another mode is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTING = {"quote": '"', "escape": '"'}

# Reader option that keeps a quoted empty field ("") as the empty string.
# Spark turns every field equal to its null marker into null, and the
# default marker is the empty string, so "" and an unquoted empty field
# would both become null.  With a control character as the marker, only
# the unquoted empty field (which the parser reports as missing) is null.
KEEP_EMPTY_STRINGS = {"nullValue": "\u0001"}

MOVIES_CSV_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS_CSV_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TAGS_CSV_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Reads every file of ``path`` as CSV with a header row.

    Without ``schema`` the column types are inferred from all rows (one
    extra distributed pass over the data); with it no inference runs.
    """
    reader = spark.read.options(header=True, multiLine=False, **QUOTING)
    if schema is None:
        reader = reader.option("inferSchema", True).option("samplingRatio", 1.0)
    else:
        reader = reader.schema(schema).option("enforceSchema", True)
    return reader.options(**options).csv(path)


def read_epoch_csv(spark: SparkSession, path: str, schema: T.StructType, time_column: str = "timestamp",
                   **options) -> DataFrame:
    """Reads a CSV export with a declared schema and turns epoch seconds into timestamps."""
    df = read_csv(spark, path, schema=schema, **options)
    return df.withColumn(time_column, F.timestamp_seconds(F.col(time_column)))


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """A movie catalog CSV export (movieId, title, pipe-separated genres)."""
    return read_csv(spark, path, schema=MOVIES_CSV_SCHEMA)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A ratings CSV export (userId, movieId, rating, epoch-second timestamp)."""
    return read_epoch_csv(spark, path, RATINGS_CSV_SCHEMA)


def read_tags_csv(spark: SparkSession, path: str) -> DataFrame:
    """A tags CSV export (userId, movieId, free-text tag, epoch-second timestamp).

    A quoted empty field is the empty tag and an unquoted empty field is null.
    """
    df = read_csv(spark, path, schema=TAGS_CSV_SCHEMA, **KEEP_EMPTY_STRINGS)
    return df.withColumn("timestamp", F.timestamp_seconds(F.col("timestamp")))


def with_epoch_seconds(df: DataFrame, time_column: str = "timestamp") -> DataFrame:
    """Replaces a timestamp column by whole epoch seconds, as CSV exports carry it."""
    return df.withColumn(time_column, F.unix_timestamp(F.col(time_column)))


def write_csv(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists",
              **options) -> None:
    """Writes ``df`` as CSV part files with a header row under the new folder ``path``.

    ``files`` sets the number of data files: a round-robin repartition
    keeps the upstream plan parallel and only the final write narrows.
    The default mode fails before writing if ``path`` exists.
    """
    out = df.repartition(files) if files else df
    (out.write.mode(mode)
     .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
              **QUOTING)
     .options(**options)
     .csv(path))


def schema_of(df: DataFrame) -> DataFrame:
    """The schema as rows of position (1-based), name, SQL type name and nullable."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, name string, data_type string, nullable boolean")


def discover_schema(spark: SparkSession, path: str) -> DataFrame:
    """Infers the column types of a CSV folder from all its rows and returns them as a table."""
    return schema_of(read_csv(spark, path))
