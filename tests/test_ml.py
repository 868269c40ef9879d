"""Split, assembly, models and search on a planted label that the features determine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelframe.functions.vocab import MODEL_FEATURES
from reelframe.ml import models, search
from reelframe.plans import models as plans

from tests import fixture_tables as fx


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up feature rows whose label is 2*Drama + Comedy.
    rows = []
    for i in range(1, 401):
        drama, comedy = float(i % 2), float((i // 2) % 2)
        rows.append((i, float(i % 4 + 1), float(i % 5), drama, comedy, float(i % 3 == 0), 0.0, 1.0,
                     2 * drama + comedy))
    cols = ["movieId", *MODEL_FEATURES, "label"]
    return spark.createDataFrame(rows, cols)


def test_split_is_repeatable_disjoint_and_partition_free(spark, planted):
    a = models.with_split(planted).select("movieId", "is_train")
    b = models.with_split(planted.repartition(7)).select("movieId", "is_train")
    assert a.exceptAll(b).count() == 0
    n_train = a.where("is_train").count()
    assert 0.7 * 400 < n_train < 0.9 * 400


def test_hash_bucket_matches_md5_rule(spark):
    import hashlib
    row = spark.range(1).select(models.hash_bucket(F.lit(42)).alias("b")).first()
    assert row.b == int(hashlib.md5(b"1234:42").hexdigest()[:8], 16) % 100


def test_assemble_keeps_order(spark, planted):
    from pyspark.ml.functions import vector_to_array
    row = models.assemble(planted.where("movieId = 3")).select(vector_to_array("features").alias("f")).first()
    assert row.f == [4.0, 3.0, 1.0, 1.0, 1.0, 0.0, 1.0]


def test_forest_learns_planted_label_and_refits_identically(spark, planted):
    prepared = models.prepare(planted)
    train, test = prepared.where("is_train"), prepared.where("not is_train")
    a = models.scored(models.fit(train, MODEL_FEATURES, models.forest()), test)
    b = models.scored(models.fit(train, MODEL_FEATURES, models.forest()), test)
    acc = models.accuracy_table(a).first()
    assert acc.accuracy >= 95.0
    assert a.select("movieId", "prediction").exceptAll(b.select("movieId", "prediction")).count() == 0
    sums = a.select(F.aggregate("probability", F.lit(0.0), lambda x, y: x + y).alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-6 for r in sums)


def test_perceptron_learns_planted_label(spark, planted):
    prepared = models.prepare(planted)
    model = models.fit(prepared.where("is_train"), ["Drama", "Comedy"],
                       models.perceptron(2, max_iter=50))
    acc = models.accuracy_table(models.scored(model, prepared.where("not is_train"))).first()
    assert acc.accuracy >= 90.0


def test_accuracy_rounds_half_up(spark):
    preds = spark.createDataFrame([(1.0, 1.0)] + [(0.0, 1.0)] * 31, "prediction double, label double")
    row = models.accuracy_table(preds).first()
    assert (row.correct, row.total, row.accuracy) == (1, 32, 3.13)


def test_majority_baseline_ties_to_smaller_label(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, True), (2.0, False), (1.0, False), (1.0, False)],
                               "label double, is_train boolean")
    row = models.majority_baseline(df).first()
    assert (row.baseline_label, row.correct, row.total, row.accuracy) == (1.0, 2, 3, 66.67)


def test_subset_search_reports_every_subset_once(spark, planted):
    out = search.subset_search(spark, planted, ("tCount", "Drama", "Comedy"),
                               lambda cols: models.perceptron(len(cols), max_iter=20), parallelism=4)
    rows = out.collect()
    assert [r.features for r in rows] == ["tCount", "Drama", "Comedy", "tCount, Drama", "tCount, Comedy",
                                          "Drama, Comedy", "tCount, Drama, Comedy"]
    assert len({r.total for r in rows}) == 1
    assert all(0.0 <= r.accuracy <= 100.0 for r in rows)


def test_features_are_chosen_without_the_test_rows(spark, planted):
    def choose(df):
        return search.choose_features(spark, df, ("tCount", "Drama"), lambda cols: models.forest(num_trees=3)).collect()

    rows = choose(planted)
    split = models.with_split(planted)
    n_train = split.where("is_train").count()
    assert [r.features for r in rows] == ["tCount", "Drama", "tCount, Drama"]
    assert {r.fold_total for r in rows} == {n_train}  # every training row is scored once, no test row is
    best, = [r for r in rows if r.chosen]
    assert best.fold_correct == max(r.fold_correct for r in rows)
    assert best.test_total == planted.count() - n_train
    assert all(r.test_total is None for r in rows if not r.chosen)
    # Other labels in the test rows change the reported accuracy at most, never the choice.
    spoilt = split.withColumn("label", F.when(F.col("is_train"), F.col("label")).otherwise(3.0 - F.col("label"))).drop("is_train")
    assert [r[:6] for r in choose(spoilt)] == [r[:6] for r in rows]


def test_subsets_order():
    assert len(search.subsets(MODEL_FEATURES)) == 127
    assert search.subsets("ab") == [("a",), ("b",), ("a", "b")]


def test_prepared_rows_spread_over_tasks(spark, planted):
    prepared = models.prepare(planted)
    filled = prepared.select(F.spark_partition_id()).distinct().count()
    prepared.unpersist()
    assert filled > 4


def test_perceptron_refits_identically(spark, planted):
    a = models.prepare(planted.repartition(3))
    b = models.prepare(planted.repartition(5))
    cols = ["gCount", "tCount", "Drama"]

    def predictions(prepared):
        model = models.fit(prepared.where("is_train"), cols, models.perceptron(3, max_iter=30))
        return models.scored(model, prepared.where("not is_train")).select("movieId", "prediction")

    assert predictions(a).exceptAll(predictions(b)).count() == 0


def test_confusion_matrix_counts_every_cell(spark):
    from collections import Counter

    # Made-up predictions: class 3 never occurs as a label, class 1 is never predicted.
    pairs = [(0.0, 0.0)] * 5 + [(0.0, 2.0)] * 2 + [(1.0, 0.0)] * 3 + [(2.0, 2.0)] * 4
    predictions = spark.createDataFrame(pairs, "label double, prediction double")
    got = {(r.label, r.prediction): (r.movies, r.share_of_label)
           for r in models.confusion_matrix(predictions).collect()}
    counts = Counter(pairs)
    totals = Counter(label for label, _ in pairs)
    want = {(float(a), float(b)): (counts[(a, b)], counts[(a, b)] / totals[a] if totals[a] else None)
            for a in range(4) for b in range(4)}
    assert got == want


def test_accuracy_is_rounded_once(spark):
    from reelframe.functions.columns import round_half_up

    rows = spark.createDataFrame([(1, 20001), (1, 32), (2, 3)], "correct long, total long")
    assert [r[0] for r in rows.select(round_half_up("correct", "total")).collect()] == [0.0, 3.13, 66.67]


def test_forest_gives_four_probabilities_without_class_three(spark):
    rows = spark.createDataFrame([(i, float(i % 5), float(i % 3)) for i in range(60)], "movieId long, x double, label double")
    scored = models.scored(models.fit(rows, ["x"], models.forest()), rows)
    assert all(len(r.probability) == 4 for r in scored.collect())


def test_saved_classifier_predicts_unrated_movies_without_training(spark, tmp_path, monkeypatch):
    rows = [(i, i % 3, i % 5, *[float(i >> k & 1) for k in range(5)], float(i % 4)) for i in range(60)]
    columns = "movieId bigint, gCount int, tCount int, " + ", ".join(f"{c} double" for c in MODEL_FEATURES[2:]) + ", label double"
    model = models.fit(spark.createDataFrame(rows, columns), MODEL_FEATURES, models.perceptron(7, max_iter=5))
    path = models.save_model(model, str(tmp_path / "model"))
    monkeypatch.setattr(models, "fit", None)
    catalog = fx.movies(spark).unionByName(spark.createDataFrame(
        [(20, "New (2025)", None), (21, None, "Drama"), (22, "Other", "Drama")], "movieId bigint, title string, genres string"))
    got = {r.movieId: r for r in plans.classify_unrated(spark, path, catalog, fx.tags(spark), fx.ratings(spark)).collect()}
    # Movie 6 is tagged but unrated; movie 7 has a null rating, which is a row.
    assert sorted(got) == [6, 20, 21, 22]
    assert got[21].probability == got[22].probability and got[21].prediction == got[22].prediction
    for r in got.values():
        assert abs(sum(r.probability) - 1) < 1e-6 and r.probability[int(r.prediction)] == max(r.probability)
