"""Analytics operators on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelframe.functions.vocab import GENRE_COLUMNS, TAG_COLUMNS
from reelframe.operators import insights

from tests import fixture_tables as fx


def test_release_year_rules(spark):
    df = spark.createDataFrame(
        [(1, "Tower (1999) "), (2, "Tower 3000"), (3, "Tower (a.k.a. X)"), (4, None), (5, "A (2001) (2002)"),
         (6, "B (199)")], "movieId bigint, title string")
    got = {r.year: r.movies for r in insights.movies_per_release_year(df).collect()}
    assert got == {1999: 1, None: 4, 2002: 1}


def test_cooccurrence_pairs_are_ordered_and_distinct(spark):
    df = spark.createDataFrame([(1, "b|a|b"), (2, "a|b|c"), (3, None), (4, "c")], "movieId bigint, genres string")
    got = {(r.genre_a, r.genre_b): r.movies for r in insights.genre_cooccurrence(df).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_most_and_top_rated(spark):
    m, r = fx.movies(spark), fx.ratings(spark)
    most = [(x.movieId, x.ratingCount) for x in insights.most_rated(r, m, k=2).collect()]
    assert most == [(2, 5), (5, 3)]
    top = [x.movieId for x in insights.top_rated(r, m).collect()]
    # Candidates need ratingCount >= 2.0: movies 1, 2 and 5; ordered by mean, then count.
    assert top == [1, 5, 2]


def test_genre_rating_stats(spark):
    got = {x.genre: (x.movies, x.rated_movies, x.mean_rating) for x in
           insights.genre_rating_stats(fx.movies(spark), fx.ratings(spark)).collect()}
    assert got["Drama"][:2] == (3, 2) and got["Drama"][2] == pytest.approx((4.5 + 4.0) / 2)
    assert got["War"] == (1, 0, None)


def test_user_tag_concentration(spark):
    rows = [(1, 10, "a")] * 3 + [(2, 10, "b")] * 3 + [(3, 11, "c")]
    tags = spark.createDataFrame(rows, "userId bigint, movieId bigint, tag string")
    got = [(x.rank, x.userId, x.tag_rows, round(x.cumulative_share, 6))
           for x in insights.user_tag_concentration(tags, k=2).collect()]
    assert got == [(1, 1, 3, round(3 / 7, 6)), (2, 2, 3, round(6 / 7, 6))]


def test_rating_histogram_keeps_nulls(spark):
    got = {x.rating: x.rows for x in insights.rating_histogram(fx.ratings(spark)).collect()}
    assert got[None] == 1 and got[1.5] == 3


def test_user_rating_profiles(spark):
    import datetime as dt

    early, late = dt.datetime(2001, 1, 1), dt.datetime(2003, 5, 6)
    rows = [(1, 10, 4.0, late), (1, 11, None, early), (1, 12, 3.0, late), (2, 10, None, early)]
    ratings = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp timestamp")
    got = {tuple(x) for x in insights.user_rating_profiles(ratings).collect()}
    assert got == {(1, 3, 2, 3.5, early, late), (2, 1, 0, None, early, early)}


def test_labels_by_genre_and_by_tag(spark):
    from reelframe.operators import features

    table = features.feature_table(fx.movies(spark), fx.tags(spark), fx.ratings(spark)).select(
        F.when(F.col("movieId") == 1, 0).otherwise(1).alias("label"), *GENRE_COLUMNS.values(), *TAG_COLUMNS.values())
    # Movies 1, 2, 3, 4 and 7 have both tags and ratings; movie 1 gets label 0, the others label 1.
    genres = {(x.genre, x.label): x.movies for x in insights.genre_label_distribution(table).collect()}
    assert genres == {(GENRE_COLUMNS["Drama"], 0): 1, (GENRE_COLUMNS["Comedy"], 0): 1, (GENRE_COLUMNS["Crime"], 1): 1,
                      (GENRE_COLUMNS["Sci-Fi"], 1): 1, (GENRE_COLUMNS["Action"], 1): 1}
    lift = {(x.term, x.label): (x.movies, x.share, x.lift) for x in insights.tag_label_lift(table).collect()}
    assert lift[(TAG_COLUMNS["funny"], 0)] == (1, 1.0, pytest.approx(5.0))
    assert lift[(TAG_COLUMNS["quirky"], 1)] == (1, 1.0, pytest.approx(1.25))


def test_rating_time_drift_matches_brute_force(spark):
    import datetime as dt
    from collections import defaultdict

    utc = dt.timezone.utc
    movies_rows = [(1, "Old (1990)"), (2, "New (2010) "), (3, "No year"), (4, None)]
    ratings_rows = [
        (1, 1, 4.0, dt.datetime(2000, 12, 31, 23, 59, 59, tzinfo=utc)),
        (2, 1, 3.0, dt.datetime(2001, 1, 1, 0, 0, 0, tzinfo=utc)),
        (3, 1, None, dt.datetime(2001, 6, 1, tzinfo=utc)),
        (1, 2, 5.0, dt.datetime(2011, 3, 1, tzinfo=utc)),
        (1, 2, 5.0, dt.datetime(2011, 3, 1, tzinfo=utc)),
        (2, 3, 2.5, dt.datetime(2011, 3, 1, tzinfo=utc)),
        (3, 4, 1.0, dt.datetime(2012, 3, 1, tzinfo=utc)),
        (4, 4, None, dt.datetime(2013, 3, 1, tzinfo=utc)),
        (5, 99, 0.5, dt.datetime(2012, 3, 1, tzinfo=utc)),
    ]
    movies = spark.createDataFrame(movies_rows, "movieId bigint, title string")
    ratings = spark.createDataFrame(ratings_rows, "userId bigint, movieId bigint, rating double, timestamp timestamp")
    release = {1: 1990, 2: 2010, 3: None, 4: None}
    cells = defaultdict(list)
    for _, movie, stars, ts in ratings_rows:
        if movie in release:
            cells[(release[movie], ts.year)].append(stars)
    want = {}
    for key, values in cells.items():
        present = [v for v in values if v is not None]
        want[key] = (len(present), sum(present) / len(present) if present else None)
    got = {(x.release_year, x.rating_year): (x.ratings, x.mean_rating)
           for x in insights.rating_time_drift(ratings, movies).collect()}
    assert got == want


def test_movie_rating_quartiles_match_sorted_ranks(spark):
    import math
    import random

    rng = random.Random(11)
    stars = [x / 2 for x in range(0, 11)]
    rows = [(1, rng.choice(stars)) for _ in range(97)]      # one heavy movie
    rows += [(2, 3.0), (2, 3.0), (2, None)]                  # repeats and a null
    rows += [(3, None)]                                      # only a null: no row
    rows += [(4, 4.5)]                                       # a single rating
    rows += [(5, 1.0), (5, 2.0), (5, 3.0), (5, 4.0)]         # even count
    ratings = spark.createDataFrame(rows, "movieId bigint, rating double")
    want = {}
    for movie in {m for m, _ in rows}:
        values = sorted(v for m, v in rows if m == movie and v is not None)
        if values:
            n = len(values)
            want[movie] = (n, *[values[math.ceil(n * q) - 1] for q in (0.25, 0.5, 0.75)])
    got = {x.movieId: (x.ratings, x.q1, x.median, x.q3)
           for x in insights.movie_rating_quartiles(ratings).collect()}
    assert got == want


def test_genre_rating_drift_counts_each_distinct_token_once(spark):
    import datetime as dt

    utc = dt.timezone.utc
    movies = spark.createDataFrame([(1, "Drama|Drama|War"), (2, "Drama"), (3, None), (4, "")],
                                   "movieId bigint, genres string")
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, dt.datetime(2001, 5, 1, tzinfo=utc)), (2, 1, None, dt.datetime(2001, 6, 1, tzinfo=utc)),
         (3, 2, 2.0, dt.datetime(2001, 12, 31, 23, 0, tzinfo=utc)), (4, 2, 3.0, dt.datetime(2002, 1, 1, tzinfo=utc)),
         (5, 3, 5.0, dt.datetime(2001, 1, 1, tzinfo=utc)), (6, 4, 1.0, dt.datetime(2001, 1, 1, tzinfo=utc)),
         (7, 9, 1.0, dt.datetime(2001, 1, 1, tzinfo=utc))],
        "userId bigint, movieId bigint, rating double, timestamp timestamp")
    got = {(x.genre, x.rating_year): (x.ratings, x.mean_rating)
           for x in insights.genre_rating_drift(ratings, movies).collect()}
    assert got == {("Drama", 2001): (2, 3.0), ("War", 2001): (1, 4.0), ("Drama", 2002): (1, 3.0),
                   ("", 2001): (1, 1.0)}


def test_tag_adoption_by_month_counts_distinct_users_and_movies(spark):
    import datetime as dt

    utc = dt.timezone.utc
    rows = [(1, 10, "a", dt.datetime(2005, 1, 31, 23, 59, 59, tzinfo=utc)),
            (1, 10, "a", dt.datetime(2005, 1, 2, tzinfo=utc)),        # repeat of user and movie
            (2, 11, None, dt.datetime(2005, 1, 3, tzinfo=utc)),
            (2, 10, "b", dt.datetime(2005, 2, 1, 0, 0, 0, tzinfo=utc))]
    tags = spark.createDataFrame(rows, "userId bigint, movieId bigint, tag string, timestamp timestamp")
    got = {x.month_start.month: (x.tag_rows, x.users, x.movies)
           for x in insights.tag_adoption_by_month(tags).collect()}
    assert got == {1: (3, 2, 2), 2: (1, 1, 1)}


def test_user_genre_affinity_matches_brute_force(spark):
    from collections import defaultdict

    movies_rows = [(1, "Drama|War"), (2, "Drama"), (3, "Comedy|Drama|Comedy"), (4, None)]
    ratings_rows = [(1, 1, 5.0), (1, 1, 3.0), (1, 2, 2.0), (1, 3, 4.0), (1, 4, 5.0), (1, 9, 1.0),
                    (2, 1, None), (2, 2, 3.0), (2, 3, 3.0),        # equal to the mean is not liked
                    (3, 1, None)]                                  # only a null: no rows
    movies = spark.createDataFrame(movies_rows, "movieId bigint, genres string")
    ratings = spark.createDataFrame(ratings_rows, "userId bigint, movieId bigint, rating double")
    tokens = {m: set(g.split("|")) for m, g in movies_rows if g is not None}
    per_pair, per_user = defaultdict(list), defaultdict(list)
    for user, movie, stars in ratings_rows:
        if stars is not None:
            per_pair[(user, movie)].append(stars)
            per_user[user].append(stars)
    cells = defaultdict(lambda: [0, 0])
    for (user, movie), values in per_pair.items():
        liked = sum(values) / len(values) > sum(per_user[user]) / len(per_user[user])
        for genre in tokens.get(movie, ()):
            cells[(user, genre)][0] += 1
            cells[(user, genre)][1] += int(liked)
    want = {k: (r, l, l / r) for k, (r, l) in cells.items()}
    got = {(x.userId, x.genre): (x.rated_movies, x.liked_movies, x.liked_share)
           for x in insights.user_genre_affinity(ratings, movies).collect()}
    assert got == want
    parts = insights.user_genre_affinity(ratings, movies, 37)
    assert {(x.userId, x.genre): (x.rated_movies, x.liked_movies, x.liked_share) for x in parts.collect()} == want
    # More parts leave each task fewer users: nothing gathers them again.
    assert parts.rdd.getNumPartitions() == 37


def test_rating_gaps_with_ties_repeats_and_a_gap_of_exactly_half_an_hour(spark):
    start = dt.datetime(2020, 1, 1)

    def at(seconds):
        return start + dt.timedelta(seconds=seconds)

    rows = [(1, 1, 3.0, at(0)), (1, 1, 4.0, at(0)), (1, 2, None, at(0)), (1, 3, 3.0, at(1800)), (1, 4, 3.0, at(3601)),
            (1, 4, 3.0, at(90 * 86400)), (2, 1, 3.0, at(5)), (3, 1, 3.0, at(0)), (3, 2, 3.0, at(0.5))]
    ratings = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp timestamp")
    got = {r.userId: (r.events, r.sessions, r.median_gap_seconds) for r in insights.rating_gaps(ratings).collect()}
    # Gaps of user 1: 0, 1800, 1801 and nearly 90 days.
    assert got == {1: (5, 3, 1800.5), 2: (1, 1, None), 3: (2, 1, 0.5)}


def test_genre_pair_lift_counts_movies_without_genres(spark):
    rows = [(1, "A|B"), (2, "A|B|A"), (3, "A"), (4, None), (5, "C")]
    movies = spark.createDataFrame(rows, "movieId bigint, genres string")
    assert [tuple(r) for r in insights.genre_pair_lift(movies).collect()] == [("A", "B", 2, 3 * 2 / 5, 2 / (3 * 2 / 5))]
