"""Approximate aggregates stay within their stated bounds (checked against exact counts)."""

from __future__ import annotations

import random

from reelframe.operators import sketches


def test_frequent_items_bounds(spark):
    rnd = random.Random(7)
    # Made-up tag stream: a few heavy values over a long tail.
    values = [f"t{int(rnd.paretovariate(1.1)) % 3000}" for _ in range(60_000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "tag string").repartition(6)
    k = 200
    got = {r.tag: r.rows for r in sketches.frequent_items(df, "tag", top=20, k=k).collect()}
    exact = {}
    for v in values:
        if v is not None:
            exact[v] = exact.get(v, 0) + 1
    n = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20
    for tag, rows in got.items():
        assert exact[tag] - n / (k + 1) <= rows <= exact[tag]
        assert exact[tag] >= c20 - 2 * n / (k + 1)


def test_frequent_items_exact_when_few_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "tag string")
    got = [(r.tag, r.rows) for r in sketches.frequent_items(df, "tag").collect()]
    assert got == [("a", 2), ("b", 1)]


def test_approx_distinct_and_median(spark):
    rows = [(m, u, float(u % 10) / 2 + 0.5) for m in range(3) for u in range(m * 500 + 1)]
    df = spark.createDataFrame(rows, "movieId bigint, userId bigint, rating double")
    raters = {r.movieId: r.raters for r in sketches.approx_distinct_per_key(df, "movieId", "userId", "raters").collect()}
    assert raters[0] == 1
    assert all(abs(raters[m] - (m * 500 + 1)) <= 0.05 * (m * 500 + 1) for m in raters)
    med = {r.movieId: r.median_rating for r in
           sketches.approx_median_per_key(df, "movieId", "rating", "median_rating").collect()}
    for m, x in med.items():
        vals = [r for mm, _, r in rows if mm == m]
        assert sum(v < x for v in vals) <= len(vals) * 0.51 and sum(v <= x for v in vals) >= len(vals) * 0.49


def test_small_groups_stay_within_the_error_bound(spark):
    rows = spark.range(20_000).selectExpr("id div 5 movieId", "id * 7919 userId")
    counts = sketches.approx_distinct_per_key(rows, "movieId", "userId", "n").filter("n not between 4.25 and 5.75")
    assert counts.count() == 0
