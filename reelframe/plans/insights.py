"""Analytics over the catalog, ratings and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.functions.vocab import GENRE_COLUMNS, TAG_COLUMNS
from reelframe.operators import insights
from reelframe.plans.featurize import FEATURE_TABLE_SQL, feature_table, saved_rating_stats
from reelframe.sources import tables

USER_PART_ROWS = 1 << 19    # ratings of the users that one task profiles


def most_rated_movies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Titles of the k movies with the most ratings."""
    return insights.most_rated(tables.ratings(spark, base_dir), tables.movies(spark, base_dir), k)


MOST_RATED_MOVIES_SQL = """
SELECT s.movieId, m.title, s.ratingCount
FROM (SELECT movieId, count(rating) AS ratingCount FROM ratings GROUP BY movieId
      ORDER BY ratingCount DESC, movieId ASC LIMIT 10) s
JOIN movies m ON m.movieId = s.movieId
"""


def top_rated_movies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k best-rated catalog movies among those rated at least as often as the average movie."""
    return insights.top_rated(tables.ratings(spark, base_dir), tables.movies(spark, base_dir), k,
                              stats=saved_rating_stats(spark, base_dir))


TOP_RATED_MOVIES_SQL = """
WITH s AS (SELECT movieId, avg(rating) AS ratingAvg, count(rating) AS ratingCount
           FROM ratings GROUP BY movieId)
SELECT s.movieId, m.title, s.ratingAvg, s.ratingCount
FROM s JOIN movies m ON m.movieId = s.movieId
WHERE s.ratingCount >= (SELECT avg(ratingCount) FROM s)
ORDER BY s.ratingAvg DESC NULLS LAST, s.ratingCount DESC, s.movieId ASC LIMIT 10
"""


def genre_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre token: movies, rated movies and the mean of their mean ratings."""
    return insights.genre_rating_stats(tables.movies(spark, base_dir), tables.ratings(spark, base_dir))


GENRE_RATING_STATS_SQL = """
WITH s AS (SELECT movieId, avg(rating) AS a FROM ratings GROUP BY movieId),
     g AS (SELECT movieId, unnest(list_distinct(string_split(genres, '|'))) AS genre
           FROM movies WHERE genres IS NOT NULL)
SELECT g.genre, count(*) AS movies, count(s.a) AS rated_movies, avg(s.a) AS mean_rating
FROM g LEFT JOIN s ON s.movieId = g.movieId GROUP BY g.genre
"""


def genre_label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the feature-table movies of each genre spread over the four classes."""
    return insights.genre_label_distribution(feature_table(spark, base_dir))


def _unpivot_sql(columns, out: str) -> str:
    parts = [f"SELECT '{c}' AS {out}, label FROM ft WHERE \"{c}\" = 1.0" for c in columns]
    return "\nUNION ALL ".join(parts)


GENRE_LABEL_DISTRIBUTION_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL})
SELECT genre, label, count(*) AS movies FROM (
{_unpivot_sql(GENRE_COLUMNS.values(), "genre")}
) GROUP BY genre, label
"""


def tag_label_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag column and label: rows, share of the term's rows and lift over the label's share."""
    return insights.tag_label_lift(feature_table(spark, base_dir))


TAG_LABEL_LIFT_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL}),
     p AS (SELECT term, label, count(*) AS movies FROM (
{_unpivot_sql(TAG_COLUMNS.values(), "term")}
           ) GROUP BY term, label),
     tt AS (SELECT term, sum(movies) AS term_rows FROM p GROUP BY term),
     lt AS (SELECT label, count(*) AS label_rows FROM ft GROUP BY label),
     n AS (SELECT count(*) AS n FROM ft)
SELECT p.term, p.label, p.movies, p.movies / tt.term_rows AS share,
       (p.movies / tt.term_rows) / (lt.label_rows / n.n) AS lift
FROM p JOIN tt ON tt.term = p.term JOIN lt ON lt.label = p.label, n
"""


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per distinct rating value, null included."""
    return insights.rating_histogram(tables.ratings(spark, base_dir))


RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS rows FROM ratings GROUP BY rating"


def genre_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies carrying each unordered pair of different genre tokens."""
    return insights.genre_cooccurrence(tables.movies(spark, base_dir))


GENRE_COOCCURRENCE_SQL = """
WITH g AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre
           FROM movies WHERE genres IS NOT NULL)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM g a JOIN g b ON a.movieId = b.movieId AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""


def genre_pair_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre pairs against the number of movies that would carry both by chance."""
    return insights.genre_pair_lift(tables.movies(spark, base_dir))


GENRE_PAIR_LIFT_SQL = f"""
WITH p AS ({GENRE_COOCCURRENCE_SQL}),
c AS (SELECT genre, count(*) AS n FROM (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre
                                        FROM movies WHERE genres IS NOT NULL) GROUP BY genre),
e AS (SELECT p.*, a.n * b.n / (SELECT count(*) FROM movies) AS expected
      FROM p JOIN c a ON a.genre = p.genre_a JOIN c b ON b.genre = p.genre_b)
SELECT genre_a, genre_b, movies, expected, movies / expected AS lift FROM e
"""


def rating_gaps_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions and median gap of each user's ratings, to tell bulk imports from ordinary use."""
    return insights.rating_gaps(tables.ratings(spark, base_dir))


RATING_GAPS_PER_USER_SQL = """
WITH e AS (SELECT DISTINCT userId, movieId, timestamp FROM ratings),
g AS (SELECT userId, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp, movieId)) AS gap
      FROM e)
SELECT userId, count(*) AS events, 1 + count(*) FILTER (WHERE gap > 1800000000) AS sessions,
       median(gap / 1000000) AS median_gap_seconds
FROM g GROUP BY userId
"""


def movies_per_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog movies per release year read from the title's final '(dddd)'."""
    return insights.movies_per_release_year(tables.movies(spark, base_dir))


MOVIES_PER_RELEASE_YEAR_SQL = """
SELECT CAST(nullif(regexp_extract(regexp_replace(title, '\\s+$', ''), '\\(([0-9]{4})\\)$', 1), '') AS INTEGER) AS year,
       count(*) AS movies
FROM movies GROUP BY 1
"""


def rating_time_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stars per release year and rating year, to see whether ratings drift over time."""
    return insights.rating_time_drift(tables.ratings(spark, base_dir), tables.movies(spark, base_dir))


RATING_TIME_DRIFT_SQL = """
SELECT CAST(nullif(regexp_extract(regexp_replace(m.title, '\\s+$', ''), '\\(([0-9]{4})\\)$', 1), '') AS INTEGER)
           AS release_year,
       CAST(year(r.timestamp) AS INTEGER) AS rating_year,
       count(r.rating) AS ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN movies m ON m.movieId = r.movieId
GROUP BY 1, 2
"""


def genre_rating_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stars per genre and rating year, to see whether genres gain or lose favour over time."""
    return insights.genre_rating_drift(tables.ratings(spark, base_dir), tables.movies(spark, base_dir))


GENRE_RATING_DRIFT_SQL = """
WITH g AS (SELECT movieId, unnest(list_distinct(string_split(genres, '|'))) AS genre
           FROM movies WHERE genres IS NOT NULL)
SELECT g.genre, CAST(year(r.timestamp) AS INTEGER) AS rating_year,
       count(r.rating) AS ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN g ON g.movieId = r.movieId
GROUP BY 1, 2
"""


def tag_adoption_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much tagging happens each month, and how many users and movies it reaches."""
    return insights.tag_adoption_by_month(tables.tags(spark, base_dir))


TAG_ADOPTION_BY_MONTH_SQL = """
SELECT date_trunc('month', timestamp) AS month_start, count(*) AS tag_rows,
       count(DISTINCT userId) AS users, count(DISTINCT movieId) AS movies
FROM tags GROUP BY 1
"""


def user_genre_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which genres each user rates above their own average, for profiling taste without a model."""
    ratings = tables.ratings(spark, base_dir)
    return insights.user_genre_affinity(ratings, tables.movies(spark, base_dir), -(-ratings.count() // USER_PART_ROWS) or 1)


USER_GENRE_AFFINITY_SQL = """
WITH um AS (SELECT userId, movieId, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2),
     u AS (SELECT userId, avg(rating) AS mu FROM ratings WHERE rating IS NOT NULL GROUP BY 1),
     g AS (SELECT movieId, unnest(list_distinct(string_split(genres, '|'))) AS genre
           FROM movies WHERE genres IS NOT NULL)
SELECT um.userId, g.genre, count(*) AS rated_movies, count(*) FILTER (WHERE um.m > u.mu) AS liked_movies,
       count(*) FILTER (WHERE um.m > u.mu) / count(*) AS liked_share
FROM um JOIN u ON u.userId = um.userId JOIN g ON g.movieId = um.movieId
GROUP BY um.userId, g.genre
"""


def movie_rating_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles of each rated movie's stars, beside the approximate median sketch."""
    return insights.movie_rating_quartiles(tables.ratings(spark, base_dir))


MOVIE_RATING_QUARTILES_SQL = """
WITH r AS (
  SELECT movieId, rating,
         row_number() OVER (PARTITION BY movieId ORDER BY rating) AS pos,
         count(*) OVER (PARTITION BY movieId) AS n
  FROM ratings WHERE rating IS NOT NULL)
SELECT movieId, n AS ratings,
       max(CASE WHEN pos = ceil(n * 0.25) THEN rating END) AS q1,
       max(CASE WHEN pos = ceil(n * 0.5) THEN rating END) AS median,
       max(CASE WHEN pos = ceil(n * 0.75) THEN rating END) AS q3
FROM r GROUP BY movieId, n
"""


def user_rating_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user rating activity: rows, non-null ratings, mean stars and active period."""
    return insights.user_rating_profiles(tables.ratings(spark, base_dir))


USER_RATING_PROFILES_SQL = """
SELECT userId, count(*) AS rows, count(rating) AS ratings, avg(rating) AS mean_rating,
       min(timestamp) AS first_rated, max(timestamp) AS last_rated
FROM ratings GROUP BY userId
"""


def user_tag_concentration(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The 20 most active tagging users and the share of all tag rows they applied."""
    return insights.user_tag_concentration(tables.tags(spark, base_dir), k)


USER_TAG_CONCENTRATION_SQL = """
WITH u AS (SELECT userId, count(*) AS tag_rows FROM tags GROUP BY userId
           ORDER BY tag_rows DESC, userId ASC LIMIT 20),
     n AS (SELECT count(*) AS n FROM tags)
SELECT CAST(row_number() OVER (ORDER BY tag_rows DESC, userId ASC) AS INTEGER) AS rank,
       userId, tag_rows, tag_rows / n.n AS share,
       sum(tag_rows) OVER (ORDER BY tag_rows DESC, userId ASC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / n.n AS cumulative_share
FROM u, n
"""
