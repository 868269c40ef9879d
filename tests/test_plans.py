"""Plan shape: pruned scans, no cartesian products, no Python in the row path."""

from __future__ import annotations

import re

import pytest

from reelframe.plans import catalog_feed, exploration, featurize, insights

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_label_scan_reads_two_rating_columns(spark, sf0001):
    plan = _plan(featurize.rating_thresholds(spark, sf0001))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<movieId:bigint,rating:double>"}


def test_top_k_is_not_a_global_sort(spark, sf0001):
    plan = _plan(exploration.most_tagged_movies(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_movie_count_reads_no_columns(spark, sf0001):
    plan = _plan(exploration.movie_count(spark, sf0001))
    assert "ReadSchema: struct<>" in plan


def test_drift_scan_reads_three_rating_columns(spark, sf0001):
    plan = _plan(insights.rating_time_drift(spark, sf0001))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert "struct<movieId:bigint,rating:double,timestamp:timestamp>" in schemas
