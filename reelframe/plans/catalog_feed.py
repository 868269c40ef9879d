"""Catalog feed jobs: parse the raw CSV lines, quarantine malformed ones and
merge the records into the movie catalog kept as a keyed snapshot table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.operators.merge import record_history, upsert_catalog
from reelframe.session import work_dir
from reelframe.sources import feed, snapshots, tables


def catalog_feed_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The well-formed feed lines as records, repeats kept."""
    return feed.records(feed.parse_lines(tables.catalog_feed(spark, base_dir)))


def catalog_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The malformed feed lines with the reason each was rejected."""
    return feed.rejects(feed.parse_lines(tables.catalog_feed(spark, base_dir)))


def catalog_feed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every well-formed feed record with the line that replaced it, for auditing the upsert.

    ``replaced_by`` is the line number of the next record for the same
    movieId; it is null for the record the upsert applies, so ``applied``
    marks exactly one record per movieId.
    """
    history = record_history(feed.records(feed.parse_lines(tables.catalog_feed(spark, base_dir))),
                             "movieId", "line_no")
    return history.withColumn("applied", history["replaced_by"].isNull())


def apply_feed(spark: SparkSession, catalog_root: str, feed_lines: DataFrame, quarantine: str) -> int:
    """Merges a feed into the newest catalog snapshot and writes the next snapshot.

    Malformed lines go to the same version of ``quarantine``.  Returns the
    version written.  A run that failed before its snapshot was committed
    can be repeated: it writes the same version again.  Re-applying a feed
    writes an identical snapshot, since the last record per movieId wins.
    """
    current = snapshots.latest_version(spark, catalog_root)
    if current is None:
        raise ValueError(f"no catalog snapshot under {catalog_root}")
    parsed = feed.parse_lines(feed_lines)
    snapshots.write_version(feed.rejects(parsed), quarantine, current + 1, overwrite=True)
    catalog = snapshots.read_version(spark, catalog_root, current)
    merged = upsert_catalog(catalog, feed.records(parsed))
    snapshots.write_version(merged, catalog_root, current + 1, overwrite=True)
    return current + 1


def seed_catalog(movies: DataFrame, catalog_root: str) -> None:
    """Writes the starting catalog as version 0 of a keyed snapshot table."""
    snapshots.write_version(movies.select("movieId", "title", "genres"), catalog_root, 0)


def catalog_feed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog after merging the feed: one row per movieId with its source."""
    root = work_dir(spark, "catalog")
    seed_catalog(tables.movies(spark, base_dir), f"{root}/table")
    version = apply_feed(spark, f"{root}/table", tables.catalog_feed(spark, base_dir),
                         f"{root}/quarantine")
    return snapshots.read_version(spark, f"{root}/table", version)


# The same CSV grammar in the regular expressions that DuckDB knows.
_FIELD = r'(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
_WELL_QUOTED = f"^{_FIELD}(?:,{_FIELD})*$"
_THREE_FIELDS = f"^({_FIELD}),({_FIELD}),({_FIELD})$"

PARSED_CTE = f"""
ex AS (
  SELECT line_no, line,
         regexp_extract(line, '{_THREE_FIELDS}', 1) AS r1,
         regexp_extract(line, '{_THREE_FIELDS}', 2) AS r2,
         regexp_extract(line, '{_THREE_FIELDS}', 3) AS r3
  FROM catalog_feed),
un AS (
  SELECT line_no, line,
         nullif(CASE WHEN starts_with(r1, '"') THEN replace(r1[2:-2], '""', '"') ELSE r1 END, '') AS f1,
         nullif(CASE WHEN starts_with(r2, '"') THEN replace(r2[2:-2], '""', '"') ELSE r2 END, '') AS f2,
         nullif(CASE WHEN starts_with(r3, '"') THEN replace(r3[2:-2], '""', '"') ELSE r3 END, '') AS f3
  FROM ex),
parsed AS (
  SELECT line_no, line, f1, f2, f3,
         CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
              WHEN line = 'movieId,title,genres' THEN 'header'
              WHEN NOT regexp_matches(line, '{_WELL_QUOTED}') THEN 'unclosed_quote'
              WHEN NOT regexp_matches(line, '{_THREE_FIELDS}') THEN 'field_count'
              WHEN NOT coalesce(regexp_matches(f1, '^[0-9]+$'), false) THEN 'bad_id'
              WHEN try_cast(f1 AS BIGINT) IS NULL THEN 'bad_id'
         END AS reason
  FROM un)
"""

CATALOG_FEED_PARSE_SQL = f"""
WITH {PARSED_CTE}
SELECT line_no, CAST(f1 AS BIGINT) AS movieId, f2 AS title, f3 AS genres
FROM parsed WHERE reason IS NULL
"""

CATALOG_FEED_QUARANTINE_SQL = f"""
WITH {PARSED_CTE}
SELECT line_no, line, reason FROM parsed WHERE reason IS NOT NULL
"""

CATALOG_FEED_UPSERT_SQL = f"""
WITH {PARSED_CTE},
latest AS (
  SELECT CAST(f1 AS BIGINT) AS movieId, arg_max_null(f2, line_no) AS title, arg_max_null(f3, line_no) AS genres
  FROM parsed WHERE reason IS NULL GROUP BY 1)
SELECT coalesce(l.movieId, m.movieId) AS movieId,
       CASE WHEN l.movieId IS NOT NULL THEN l.title ELSE m.title END AS title,
       CASE WHEN l.movieId IS NOT NULL THEN l.genres ELSE m.genres END AS genres,
       CASE WHEN l.movieId IS NOT NULL THEN 'feed' ELSE 'catalog' END AS source
FROM movies m FULL OUTER JOIN latest l ON l.movieId = m.movieId
"""

CATALOG_FEED_HISTORY_SQL = f"""
WITH {PARSED_CTE},
rec AS (
  SELECT line_no, CAST(f1 AS BIGINT) AS movieId, f2 AS title, f3 AS genres
  FROM parsed WHERE reason IS NULL),
hist AS (
  SELECT line_no, movieId, title, genres,
         lead(line_no) OVER (PARTITION BY movieId ORDER BY line_no) AS replaced_by
  FROM rec)
SELECT line_no, movieId, title, genres, replaced_by, replaced_by IS NULL AS applied FROM hist
"""
