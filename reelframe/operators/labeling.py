"""Rating statistics, global thresholds and the four-class movie labels.

The label of a movie compares its rating count and mean rating with two
global thresholds: the mean of per-movie means and the mean of per-movie
counts.  The thresholds are scalar subqueries of the same plan, so the
labels stay one lazy plan: Spark runs the threshold aggregate first and
uses its one row as literals, with no collect and no cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Class labels: (count high?, mean high?) -> label.  Equality counts as high.
POPULAR_LIKED = 0.0
POPULAR_DISLIKED = 1.0
NICHE_LIKED = 2.0
NICHE_DISLIKED = 3.0


def rating_stats(ratings: DataFrame, key: str = "movieId", value: str = "rating") -> DataFrame:
    """Per key: ratingAvg, the mean of non-null values, and ratingCount, their number.

    Every row counts, repeats included.  The aggregate combines partial
    sums map-side, so a movie holding a tenth of all ratings adds one
    partial row per input partition, not a tenth of the shuffle.  The key
    is never null in a delivery; filtering on it anyway gives the stats
    the same plan whether or not a join later needs non-null keys, so the
    threshold subquery and the joined side share one shuffle.
    """
    return ratings.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias("ratingAvg"),
                                    F.count(value).alias("ratingCount"))


def thresholds(stats: DataFrame) -> DataFrame:
    """One row: avgRating, the mean of non-null ratingAvg, and avgCount, the mean of ratingCount."""
    return stats.agg(F.avg("ratingAvg").alias("avgRating"),
                     F.avg("ratingCount").cast("double").alias("avgCount"))


def label_expr(avg: Column, count: Column, avg_threshold: Column, count_threshold: Column) -> Column:
    """The four-class label from a mean and a count against the thresholds.

    A null mean fails every comparison and falls through to 3.0.
    """
    high_n = count >= count_threshold
    high_a = avg >= avg_threshold
    return (F.when(high_n & high_a, F.lit(POPULAR_LIKED))
            .when(high_n & (avg < avg_threshold), F.lit(POPULAR_DISLIKED))
            .when((count < count_threshold) & high_a, F.lit(NICHE_LIKED))
            .otherwise(F.lit(NICHE_DISLIKED)))


def with_labels(stats: DataFrame, thresholds_df: DataFrame | None = None) -> DataFrame:
    """Adds ``label`` to a stats table, thresholds taken from ``thresholds_df``.

    The thresholds default to those of ``stats`` itself.  Both are scalar
    subqueries, which Spark merges into a single aggregate.
    """
    thr = thresholds(stats) if thresholds_df is None else thresholds_df
    avg_r = thr.select("avgRating").scalar()
    avg_c = thr.select("avgCount").scalar()
    return stats.withColumn("label", label_expr(F.col("ratingAvg"), F.col("ratingCount"), avg_r, avg_c))


def quadrant_labels(ratings: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """movieId and label for every movieId of ratings.

    ``stats`` may pass ``rating_stats(ratings)`` computed (and saved) once.
    """
    stats = rating_stats(ratings) if stats is None else stats
    return with_labels(stats).select("movieId", "label")
