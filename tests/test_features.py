"""Labels, multi-hot flags and the feature table on the hand-computed fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelframe.functions.vocab import GENRE_COLUMNS, TAG_COLUMNS, feature_columns, vocabulary
from reelframe.operators import features, labeling

from tests import fixture_tables as fx


def test_thresholds_are_mean_of_means_not_pooled_mean(spark):
    row = labeling.thresholds(labeling.rating_stats(fx.ratings(spark))).first()
    assert row.avgRating == pytest.approx(3.0)
    assert row.avgCount == pytest.approx(2.0)


def test_quadrant_labels(spark):
    got = {r.movieId: r.label for r in labeling.quadrant_labels(fx.ratings(spark)).collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 2.0, 4: 3.0, 5: 0.0, 7: 3.0}


def test_quadrant_labels_of_empty_ratings(spark):
    empty = fx.ratings(spark).where(F.lit(False))
    assert labeling.quadrant_labels(empty).count() == 0


def test_labels_plan_has_no_cartesian_product(spark):
    plan = labeling.quadrant_labels(fx.ratings(spark))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_feature_table_rows_and_flags(spark):
    ft = features.feature_table(fx.movies(spark), fx.tags(spark), fx.ratings(spark))
    assert ft.columns == feature_columns()
    rows = {r.movieId: r.asDict() for r in ft.collect()}
    assert set(rows) == {1, 2, 3, 4, 7}
    ones = {m: {c for c, v in r.items() if c not in ("movieId", "title", "label", "gCount", "tCount") and v == 1.0}
            for m, r in rows.items()}
    assert ones[1] == {"Drama", "Comedy", "funny", "dark_comedy"}
    assert ones[2] == {"Crime", "Sci_Fi", "tCrime", "tSci_fi"}
    assert ones[3] == set() and ones[4] == {"Action", "dark"} and ones[7] == {"quirky"}
    assert [(rows[m]["label"], rows[m]["gCount"], rows[m]["tCount"]) for m in (1, 2, 3, 4, 7)] == [
        (0.0, 2, 3), (1.0, 3, 2), (2.0, 1, 0), (3.0, 1, 1), (3.0, 0, 1)]


def test_feature_table_has_no_null_flags(spark):
    ft = features.feature_table(fx.movies(spark), fx.tags(spark), fx.ratings(spark))
    nulls = ft.select([F.sum(F.col(f"`{c}`").isNull().cast("int")).alias(c) for c in ft.columns[2:]]).first()
    assert all(v == 0 for v in nulls)


def test_dropped_movies_complement_the_feature_table(spark):
    m, t, r = fx.movies(spark), fx.tags(spark), fx.ratings(spark)
    dropped = {row.movieId: row.reason for row in features.dropped_movies(m, t, r).collect()}
    assert dropped == {5: "no_tags", 6: "no_ratings"}


def test_multi_hot_equals_indicator_map_lookup(spark):
    movies = fx.movies(spark)
    flags = features.genre_flags(movies)
    maps = features.genre_indicator_maps(movies).select(
        "movieId", *[F.coalesce(F.col("genre_map")[t], F.lit(0.0)).alias(n) for t, n in GENRE_COLUMNS.items()])
    assert flags.drop("gCount").exceptAll(maps).count() == 0


def test_indicator_map_collapses_repeats_and_keeps_nulls(spark):
    df = spark.createDataFrame([(1, "A|A|B"), (2, None), (3, "")], "movieId bigint, genres string")
    got = {r.movieId: r.genre_map for r in features.genre_indicator_maps(df).collect()}
    assert got == {1: {"A": 1.0, "B": 1.0}, 2: None, 3: {"": 1.0}}


def test_tag_sets_sorted_and_counted(spark):
    got = {r.movieId: (r.tags, r.tCount) for r in features.movie_tag_sets(fx.tags(spark)).collect()}
    assert got[1] == (["Funny", "dark comedy", "funny"], 3)
    assert got[3] == ([], 0)


def test_tag_flags_match_tag_sets(spark):
    flags = features.tag_flags(fx.tags(spark))
    sets = features.movie_tag_sets(fx.tags(spark)).select(
        "movieId", "tCount",
        *[F.coalesce(F.array_contains("tags", t).cast("double"), F.lit(0.0)).alias(n) for t, n in TAG_COLUMNS.items()])
    assert flags.exceptAll(sets).count() == 0 and sets.exceptAll(flags).count() == 0


def test_vocabulary_rejects_case_collisions():
    with pytest.raises(ValueError):
        vocabulary(["Crime", "crime"])


def test_feature_table_survives_repartitioning(spark):
    m, t, r = fx.movies(spark), fx.tags(spark), fx.ratings(spark)
    a = features.feature_table(m, t, r)
    b = features.feature_table(m.repartition(3), t.repartition(5), r.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
