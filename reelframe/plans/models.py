"""The search job and its model queries over the feature table.

Run the search as a standalone job over a feature table written by the
featurize job::

    python -m reelframe.plans.models FEATURE_TABLE_CSV [--model mlp|forest] [--reduced]

It prints one line per feature subset with its held-out accuracy.
"""

from __future__ import annotations

import argparse

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.vocab import MODEL_FEATURES
from reelframe.ml import models, search
from reelframe.operators import features
from reelframe.plans.catalog_feed import catalog_feed_upsert
from reelframe.plans.featurize import FEATURE_TABLE_SQL, feature_table, read_feature_table, write_feature_table
from reelframe.session import RECOMMENDED_CONF, materialize, work_dir
from reelframe.sources import tables

# The small search: three features and short training.
REDUCED_FEATURES = ("tCount", "Drama", "Comedy")
REDUCED_MAX_ITER = 20


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """movieId, label and is_train of every feature-table row."""
    return models.with_split(feature_table(spark, base_dir)).select("movieId", "label", "is_train")


_BUCKET_SQL = "CAST('0x' || substr(md5('1234:' || CAST(movieId AS VARCHAR)), 1, 8) AS BIGINT) % 100"

TRAIN_TEST_SPLIT_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL})
SELECT movieId, label, ({_BUCKET_SQL}) < 80 AS is_train FROM ft
"""


def assemble_features(spark: SparkSession, base_dir: str, columns=MODEL_FEATURES) -> DataFrame:
    """movieId, the model features as an ordered array of doubles, and label."""
    from pyspark.ml.functions import vector_to_array
    out = models.assemble(feature_table(spark, base_dir), columns)
    return out.select("movieId", vector_to_array("features").alias("features"), "label")


ASSEMBLE_FEATURES_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL})
SELECT movieId, [{", ".join(f'CAST("{c}" AS DOUBLE)' for c in MODEL_FEATURES)}] AS features, label FROM ft
"""


def _scored_once(model, prepared: DataFrame, rows: DataFrame, keep=("movieId",)) -> DataFrame:
    """The predictions for ``rows``, saved so that the cached table can be released."""
    try:
        return materialize(models.scored(model, rows, keep=keep))
    finally:
        prepared.unpersist()


def _fitted(spark: SparkSession, base_dir: str, estimator):
    prepared = models.prepare(feature_table(spark, base_dir))
    model = models.fit(prepared.where(F.col("is_train")), MODEL_FEATURES, estimator)
    return prepared, model


def _test_predictions(spark: SparkSession, base_dir: str, estimator) -> DataFrame:
    prepared, model = _fitted(spark, base_dir, estimator)
    return _scored_once(model, prepared, prepared.where(~F.col("is_train")))


def mlp_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-row predictions of the seven-feature perceptron trained on the training rows."""
    return _test_predictions(spark, base_dir, models.perceptron(len(MODEL_FEATURES)))


def random_forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-row predictions of the ten-tree forest trained on the training rows."""
    return _test_predictions(spark, base_dir, models.forest())


def batch_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature-table row scored by the seven-feature perceptron fitted on the training rows."""
    prepared, model = _fitted(spark, base_dir, models.perceptron(len(MODEL_FEATURES)))
    return _scored_once(model, prepared, prepared, keep=("movieId", "is_train"))


def train_classifier(spark: SparkSession, base_dir: str, path: str) -> str:
    """Trains the seven-feature perceptron on the training rows and saves it to ``path``."""
    prepared, model = _fitted(spark, base_dir, models.perceptron(len(MODEL_FEATURES)))
    prepared.unpersist()
    return models.save_model(model, path)


def classify_unrated(spark: SparkSession, model_path: str, catalog: DataFrame, tags: DataFrame,
                     ratings: DataFrame) -> DataFrame:
    """Class and class probabilities, by a saved model, of every catalog movie that has no ratings row."""
    rows = features.unrated_features(catalog, tags, ratings)
    return models.classified(PipelineModel.load(model_path), rows, keep=("movieId", "title"))


def classify_new_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether movies that nobody has rated yet, those new in the feed included, will be popular and liked."""
    model_path = train_classifier(spark, base_dir, work_dir(spark, "classifier"))
    return classify_unrated(spark, model_path, catalog_feed_upsert(spark, base_dir), tables.tags(spark, base_dir),
                            tables.ratings(spark, base_dir))


def mlp_test_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the seven-feature perceptron."""
    return models.accuracy_table(mlp_classifier(spark, base_dir), ", ".join(MODEL_FEATURES))


def mlp_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test movies per (true class, predicted class) for the seven-feature perceptron."""
    return models.confusion_matrix(mlp_classifier(spark, base_dir))


def majority_baseline_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy of always predicting the most common training label."""
    return models.majority_baseline(models.with_split(feature_table(spark, base_dir)))


MAJORITY_BASELINE_ACCURACY_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL}),
s AS (SELECT label, ({_BUCKET_SQL}) < 80 AS is_train FROM ft),
b AS (SELECT label FROM s WHERE is_train GROUP BY label ORDER BY count(*) DESC, label ASC LIMIT 1),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE label = (SELECT label FROM b)) AS correct
      FROM s WHERE NOT is_train)
SELECT b.label AS baseline_label, t.correct, t.total,
       CAST(round(CAST(100 * t.correct AS DECIMAL(38, 10)) / t.total, 2) AS DOUBLE) AS accuracy
FROM b, t
"""


def _written_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the featurize job into the work folder and reads its CSV back, as the search job does."""
    path = write_feature_table(spark, base_dir, work_dir(spark, "feature-table") + "/features.csv")
    return read_feature_table(spark, path)


def feature_subset_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out perceptron accuracy for each of the 127 subsets of the seven features."""
    return search.subset_search(spark, _written_feature_table(spark, base_dir), MODEL_FEATURES,
                                search.perceptron_for)


def reduced_feature_subset_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 7-subset search over tCount, Drama and Comedy with 20-iteration perceptrons."""
    return search.subset_search(spark, _written_feature_table(spark, base_dir), REDUCED_FEATURES,
                                lambda cols: search.perceptron_for(cols, max_iter=REDUCED_MAX_ITER))


def chosen_feature_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The subset of tCount, Drama and Comedy to train with, chosen by cross-validation, and its unbiased accuracy."""
    return search.choose_features(spark, _written_feature_table(spark, base_dir), REDUCED_FEATURES,
                                  lambda cols: search.perceptron_for(cols, max_iter=REDUCED_MAX_ITER))


def forest_feature_subset_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out ten-tree forest accuracy for each of the 127 subsets of the seven features."""
    return search.subset_search(spark, _written_feature_table(spark, base_dir), MODEL_FEATURES,
                                search.forest_for)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Feature-subset search over a written feature table.")
    parser.add_argument("feature_table", help="CSV folder written by the featurize job")
    parser.add_argument("--model", choices=("mlp", "forest"), default="mlp")
    parser.add_argument("--reduced", action="store_true", help="tCount, Drama, Comedy; 20 iterations")
    parser.add_argument("--partitions", type=int, default=search.PARTITIONS, help="tasks in each pass of a fit")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("feature-subset-search")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    table = read_feature_table(spark, args.feature_table)
    if args.model == "forest":
        make, cands = search.forest_for, MODEL_FEATURES
    elif args.reduced:
        make, cands = (lambda cols: search.perceptron_for(cols, REDUCED_MAX_ITER)), REDUCED_FEATURES
    else:
        make, cands = search.perceptron_for, MODEL_FEATURES
    for row in search.subset_search(spark, table, cands, make, partitions=args.partitions).collect():
        print(f"Accuracy = {row['accuracy']:.2f}% Features: {row['features']}.")


if __name__ == "__main__":
    main()
