"""Similar movies against brute force, and the recommender on made-up tastes."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from reelframe.operators import similarity

MOVIES = "movieId bigint, title string, genres string"


def brute_force(pairs, k):
    raters = {}
    for user, movie in pairs:
        raters.setdefault(movie, set()).add(user)
    out = set()
    for a in raters:
        near = [(len(raters[a] & raters[b]) / len(raters[a] | raters[b]), len(raters[a] & raters[b]), -b)
                for b in raters if b != a and raters[a] & raters[b]]
        out |= {(a, i, -b, n, s) for i, (s, n, b) in enumerate(sorted(near, reverse=True)[:k], 1)}
    return out


@pytest.mark.parametrize("list_size", [3, 512])
def test_similar_movies_equal_brute_force(spark, list_size):
    rng = random.Random(list_size)
    # User 0 rated everything and movie 1 was rated by everyone.
    rows = [(0, m) for m in range(1, 41)] + [(u, 1) for u in range(60)]
    rows += [(rng.randrange(60), int(1 + 40 * rng.random() ** 2)) for _ in range(400)]
    ratings = spark.createDataFrame([(u, m, None if u % 3 else 2.0) for u, m in rows * 2 + [(5, 999)]],
                                    "userId bigint, movieId bigint, rating double")
    movies = spark.createDataFrame([(m, f"Film {m}" if m % 2 else None, None) for m in range(1, 51)], MOVIES)
    pairs = similarity.raters(ratings, movies)
    got = similarity.similar_movies(pairs, movies, 4, list_size).collect()
    assert {(r.movieId, r.rank, r.similar_movieId, r.shared_users, r.similarity) for r in got} == brute_force(set(rows), 4)
    assert all(r.similar_title == (f"Film {r.similar_movieId}" if r.similar_movieId % 2 else None) for r in got)


@pytest.mark.parametrize("task_entries", [1, 150, 400])
def test_movies_too_large_for_a_task_keep_all_their_pairs(spark, task_entries):
    rng = random.Random(task_entries)
    rows = {(u, 1) for u in range(50)} | {(rng.randrange(60), int(1 + 40 * rng.random() ** 2)) for _ in range(400)}
    pairs = spark.createDataFrame(sorted(rows), "userId bigint, movieId bigint")
    movies = spark.createDataFrame([(m, None, None) for m in range(1, 51)], MOVIES)
    got = similarity.similar_movies(pairs, movies, 4, 5, task_entries).collect()
    assert {(r.movieId, r.rank, r.similar_movieId, r.shared_users, r.similarity) for r in got} == brute_force(rows, 4)
    assert len(got) == len({(r.movieId, r["rank"]) for r in got})


def test_pairs_of_movies_are_not_shuffled(spark):
    pairs = spark.createDataFrame([(u, m) for u in range(20) for m in range(30)], "userId bigint, movieId bigint")
    movies = spark.createDataFrame([(m, None, None) for m in range(30)], MOVIES)
    plan = similarity.similar_movies(pairs, movies)._jdf.queryExecution().optimizedPlan().toString()
    # The lists are counted where they arrive; no aggregate over pairs follows.
    assert "MapInArrow" in plan and "Aggregate" not in plan


@pytest.fixture(scope="module")
def tastes(spark):
    """Ratings made up from a movie's quality, a user's mildness and a liking for even or odd movies."""
    rng = random.Random(1)
    rows = []
    for user, movie in itertools.product(range(80), range(40)):
        if rng.random() < 0.4:
            stars = 3 + (movie % 5 - 2) * 0.4 + (user % 3 - 1) * 0.3 + (0.8 if user % 2 == movie % 2 else -0.8)
            rows.append((2**40 + user, 2**40 + movie, min(5.0, max(0.5, round(2 * stars) / 2))))
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double").cache()
