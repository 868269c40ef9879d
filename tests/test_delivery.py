"""Loading deliveries into a store: accounts, repeats, and a load that stopped halfway."""

from __future__ import annotations

import datetime as dt

import pytest

from reelframe.plans import delivery
from reelframe.sources import buckets, snapshots

from tests import fixture_tables as fx

T = dt.datetime(2021, 1, 1)
RATINGS = "userId bigint, movieId bigint, rating double, timestamp timestamp"
TAGS = "userId bigint, movieId bigint, tag string, timestamp timestamp"
# Made-up feed lines: movie 50 is new, movie 1 changes twice, one line is malformed.
LINES = [(1, "movieId,title,genres"), (2, "50,New (2021),Drama"), (3, "1,Once (1995),War"), (4, "1,Twice (1995),War"), (5, "x")]


def inputs(spark, later=0):
    time = T + dt.timedelta(days=later)
    ratings = [(1, 50, 4.0, time), (1, 50, 4.0, time), (1, 50, 3.0, time), (1, 50, 5.0, T - dt.timedelta(days=9)),
               (2, 1, None, time), (2, 1, 0.0, time), (2, 77, 3.0, time), (3, 1, 2.5, time)]
    tags = [(1, 50, "slow", time), (1, 50, "slow", time), (1, 50, "", time), (1, 50, None, time), (2, 77, "dark", time), (3, 1, "dark", time)]
    return (spark.createDataFrame(LINES, "line_no bigint, line string"), spark.createDataFrame(ratings, RATINGS),
            spark.createDataFrame(tags, TAGS))


EXPECTED = {("catalog_feed", "header"): 1, ("catalog_feed", "accepted"): 2, ("catalog_feed", "superseded"): 1,
            ("catalog_feed", "field_count"): 1, ("ratings", "accepted"): 2, ("ratings", "superseded"): 3,
            ("ratings", "null_rating"): 1, ("ratings", "off_scale"): 1, ("ratings", "unknown_movie"): 1,
            ("tags", "accepted"): 2, ("tags", "repeated"): 1, ("tags", "no_text"): 2, ("tags", "unknown_movie"): 1}


def outcomes(df):
    return {(r.table_name, r.outcome): r.rows for r in df.collect()}


def contents(spark, store):
    version = snapshots.latest_version(spark, f"{store}/outcomes")
    return {t: sorted(map(repr, snapshots.read_version(spark, f"{store}/{t}", version).collect()))
            for t in ("catalog", "ratings", "tags", "features", "quarantine")}


@pytest.fixture
def store(spark, tmp_path):
    delivery.start_store(str(tmp_path), fx.movies(spark))
    return str(tmp_path)


def test_every_row_has_one_outcome_and_a_repeat_changes_nothing(spark, store):
    assert outcomes(delivery.load(spark, store, "monday", *inputs(spark))) == EXPECTED
    first = contents(spark, store)
    assert len(first["ratings"]) == 2 and len(first["tags"]) == 2 and len(first["features"]) == 2
    assert outcomes(delivery.load(spark, store, "monday", *inputs(spark))) == EXPECTED
    assert snapshots.committed_versions(spark, f"{store}/outcomes") == [1] and contents(spark, store) == first
    # The same rows under another name are accepted again, and the tables still hold the same rows.
    assert outcomes(delivery.load(spark, store, "monday again", *inputs(spark))) == EXPECTED
    assert contents(spark, store) == first


def test_later_delivery_replaces_older_ratings(spark, store):
    delivery.load(spark, store, "monday", *inputs(spark))
    delivery.load(spark, store, "tuesday", *inputs(spark, later=1))
    table = snapshots.read_version(spark, f"{store}/ratings", 2).collect()
    assert {(r.userId, r.movieId, r.rating, r.timestamp) for r in table} == {
        (1, 50, 4.0, T + dt.timedelta(days=1)), (3, 1, 2.5, T + dt.timedelta(days=1))}
    assert snapshots.read_version(spark, f"{store}/tags", 2).count() == 4


def test_a_load_that_stopped_halfway_is_repeated(spark, store, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(delivery.features, "feature_table", stop)
        with pytest.raises(RuntimeError):
            delivery.load(spark, store, "monday", *inputs(spark))
    assert snapshots.latest_version(spark, f"{store}/outcomes") is None
    assert outcomes(delivery.load(spark, store, "monday", *inputs(spark))) == EXPECTED
    assert len(contents(spark, store)["ratings"]) == 2


def test_refresh_rewrites_only_buckets_with_a_changed_movie(spark, tmp_path):
    movies, tags, ratings = fx.movies(spark), fx.tags(spark), fx.ratings(spark)
    path = buckets.write_table(delivery.features.feature_table(movies, tags, ratings), str(tmp_path / "features"), "movieId")

    def files():
        return {f: f.stat().st_mtime_ns for f in (tmp_path / "features").glob("bucket=*/*.parquet")}

    first = files()
    assert delivery.refresh_features(path, movies, tags, ratings).count() == 0 and files() == first
    # Movie 3 gets a new title and another tag; movie 5 had no tags before.
    catalog = movies.where("movieId != 3").union(spark.createDataFrame([(3, "Gamma II", "Unlisted")], movies.schema))
    more = tags.union(spark.createDataFrame([(1, 3, "dark", T), (1, 5, "slow", T)], tags.schema))
    changes = {r.movieId: (r.change, r.changed_columns) for r in delivery.refresh_features(path, catalog, more, ratings).collect()}
    assert changes == {3: ("changed", ["title", "tCount", "dark"]), 5: ("added", [])}
    kept = {f for f in first if f in files()}
    assert kept and len(first) - len(kept) <= 2
    want = delivery.features.feature_table(catalog, more, ratings)
    assert sorted(map(repr, buckets.read_table(want, path).collect())) == sorted(map(repr, want.collect()))
    second = files()
    assert delivery.refresh_features(path, catalog, more, ratings).count() == 0 and files() == second
