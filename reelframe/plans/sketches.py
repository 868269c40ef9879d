"""Approximate per-movie and per-tag statistics in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.operators import sketches
from reelframe.sources import tables


def approx_distinct_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per movieId of ratings (HyperLogLog++, 1% relative deviation)."""
    return sketches.approx_distinct_per_key(tables.ratings(spark, base_dir), "movieId", "userId", "raters")


def approx_rating_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median of each movie's non-null ratings (rank error 0.1%)."""
    return sketches.approx_median_per_key(tables.ratings(spark, base_dir), "movieId", "rating", "median_rating")


def approx_top_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most applied tag texts with counts off by at most N/4001."""
    return sketches.frequent_items(tables.tags(spark, base_dir), "tag", top=20)
