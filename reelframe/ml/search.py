"""Exhaustive feature-subset search.

Every non-empty subset of the candidate features gets its own model,
fitted on the training rows and scored on the test rows.  Subsets are
listed by size, then in declared order, and each is reported once.

The prepared split is laid out and cached once; the fits are submitted
from a bounded pool of driver threads, so several small fits run at the
same time on the cluster instead of one after another.  The scores are
one small row per subset.  The best score is an optimistic estimate:
it picks the maximum over the same test rows it reports.
``choose_features`` avoids that: it picks a subset by cross-validation on
the training rows and uses the test rows for the chosen subset alone.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.columns import hash_bucket
from reelframe.functions.vocab import MODEL_FEATURES
from reelframe.ml import models

# Partitions of the split during a search.  The fits run side by side, so the
# models spread over the cluster; more tasks in each fit mostly add scheduling.
PARTITIONS = 1

# Seed of the folds; it differs from the split's, whose hash also chose the training rows.
FOLD_SEED = 4321

CHOICE_SCHEMA = ("features string, n_features int, fold_correct bigint, fold_total bigint, fold_accuracy double, "
                 "chosen boolean, test_correct bigint, test_total bigint, test_accuracy double")

RESULT_SCHEMA = "features string, n_features int, correct bigint, total bigint, accuracy double"


def subsets(features) -> list[tuple[str, ...]]:
    """All non-empty subsets, by size and then in declared order."""
    features = list(features)
    return [c for n in range(1, len(features) + 1) for c in itertools.combinations(features, n)]


def perceptron_for(columns, max_iter: int = 100):
    return models.perceptron(len(columns), max_iter=max_iter)


def forest_for(columns):
    return models.forest()


def _correct(train: DataFrame, test: DataFrame, columns, make_estimator) -> tuple[int, int, float | None]:
    """Fits on ``train`` and returns the correct and all rows of ``test``, and the accuracy."""
    model = models.fit(train, columns, make_estimator(columns))
    row = models.accuracy_table(models.scored(model, test)).first()
    return int(row["correct"]), int(row["total"]), None if row["accuracy"] is None else float(row["accuracy"])


def _score(prepared: DataFrame, columns, make_estimator) -> tuple:
    train, test = prepared.where(F.col("is_train")), prepared.where(~F.col("is_train"))
    return (", ".join(columns), len(columns), *_correct(train, test, columns, make_estimator))


def _threads(spark: SparkSession, parallelism: int | None) -> int:
    return parallelism or max(1, min(32, 2 * spark.sparkContext.defaultParallelism))


def subset_search(spark: SparkSession, features_df: DataFrame, candidates=MODEL_FEATURES,
                  make_estimator=perceptron_for, parallelism: int | None = None,
                  partitions: int = PARTITIONS) -> DataFrame:
    """Held-out accuracy for every non-empty subset of ``candidates``.

    ``make_estimator(columns)`` returns the untrained estimator of a
    subset.  ``parallelism`` bounds concurrent fits.  Small fits spend
    most of their time waiting on the driver between iterations, so the
    default is twice the session's default parallelism, at most 32.
    ``partitions`` is the number of tasks in each pass of a fit; raise it
    for a table that is too large for one task.
    """
    combos = subsets(candidates)
    prepared = models.prepare(features_df, candidates, partitions=partitions)
    try:
        with ThreadPoolExecutor(max_workers=_threads(spark, parallelism)) as pool:
            rows = list(pool.map(lambda c: _score(prepared, list(c), make_estimator), combos))
    finally:
        prepared.unpersist()
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def choose_features(spark: SparkSession, features_df: DataFrame, candidates=MODEL_FEATURES,
                    make_estimator=perceptron_for, folds: int = 3, parallelism: int | None = None,
                    partitions: int = PARTITIONS) -> DataFrame:
    """One row per subset of ``candidates`` with its cross-validated accuracy; the best one is ``chosen``.

    The training rows are cut into ``folds`` by a hash of their key.  Each
    is scored by a model fitted on the others, and the subset with the most
    correct rows is chosen, ties going to the one listed first, which has
    fewer features.  Only the chosen subset is then fitted on all training
    rows and scored on the test rows, so its test accuracy is no maximum
    over many tries.  Every fold needs training rows outside it.
    """
    combos = subsets(candidates)
    prepared = models.prepare(features_df, candidates, partitions=partitions)
    train = prepared.where(F.col("is_train")).withColumn("fold", hash_bucket("movieId", FOLD_SEED, folds))

    def fold_score(task):
        columns, fold = task
        return _correct(train.where(F.col("fold") != fold), train.where(F.col("fold") == fold), columns, make_estimator)

    try:
        with ThreadPoolExecutor(max_workers=_threads(spark, parallelism)) as pool:
            scores = list(pool.map(fold_score, [(list(c), f) for c in combos for f in range(folds)]))
        totals = [tuple(sum(s[i] for s in scores[n * folds:(n + 1) * folds]) for i in (0, 1)) for n in range(len(combos))]
        best = max(range(len(combos)), key=lambda n: (totals[n][0], -n))
        tested = _score(prepared, list(combos[best]), make_estimator)[2:]
    finally:
        prepared.unpersist()
    rows = [(", ".join(c), len(c), correct, total, round(100 * correct / total, 2) if total else None, n == best,
             *(tested if n == best else (None, None, None))) for n, (c, (correct, total)) in enumerate(zip(combos, totals))]
    return spark.createDataFrame(rows, CHOICE_SCHEMA)
