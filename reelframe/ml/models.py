"""Splitting, assembling, training, scoring and evaluating classifiers.

The split is a hash of the key and a seed, so a movie lands on the same
side whatever the partitioning or row order.  Models are Spark MLlib
estimators; their fits are distributed over the training partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import hash_bucket, round_half_up
from reelframe.functions.vocab import MODEL_FEATURES

SEED = 1234
TRAIN_BUCKETS = 80          # buckets 0..79 of 100 train, 80..99 test
NUM_CLASSES = 4
# Partitions of a prepared split, so that each pass of a fit runs as several
# tasks.  Forests draw their samples per partition, so the number is fixed and
# does not follow the rows.
PARTITIONS = 16


def with_split(df: DataFrame, key: str = "movieId", seed: int = SEED,
               train_buckets: int = TRAIN_BUCKETS) -> DataFrame:
    """Adds is_train: true when the key's hash bucket (of 100) is below ``train_buckets``."""
    return df.withColumn("is_train", hash_bucket(key, seed) < F.lit(train_buckets))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = SEED):
    """Spark's seeded random split.  Its result depends on the partitioning of ``df``."""
    return df.randomSplit(list(weights), seed)


def assembler(columns, output: str = "features") -> VectorAssembler:
    """Packs numeric columns, in the given order, into one vector; null or NaN input fails."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def assemble(df: DataFrame, columns=MODEL_FEATURES, keep=("movieId",)) -> DataFrame:
    """keep columns, the feature vector and the label."""
    return assembler(columns).transform(df).select(*keep, "features", "label")


def perceptron(n_features: int, n_classes: int = NUM_CLASSES, max_iter: int = 100,
               block_size: int = 128, seed: int = SEED, features: str = "features") -> MultilayerPerceptronClassifier:
    """A perceptron with layers n, n+2, n+1 and n_classes, trained with L-BFGS on unscaled input."""
    return MultilayerPerceptronClassifier(
        layers=[n_features, n_features + 2, n_features + 1, n_classes], blockSize=block_size,
        seed=seed, maxIter=max_iter, featuresCol=features, labelCol="label")


def forest(num_trees: int = 10, seed: int = SEED, features: str = "features") -> RandomForestClassifier:
    """A random forest of ``num_trees`` trees with a fixed seed, so refits agree."""
    return RandomForestClassifier(numTrees=num_trees, seed=seed, featuresCol=features, labelCol="label")


def prepare(features_df: DataFrame, columns=MODEL_FEATURES, key: str = "movieId",
            partitions: int = PARTITIONS) -> DataFrame:
    """The split feature table with only key, model columns, label and is_train, laid out and cached.

    The result is persisted (memory, then disk) because every fit reads it
    once per iteration; ``partitions`` suits the table's size.  Rows are
    placed by a hash of the key and sorted by it, so every fit sees the
    same rows in the same order and refits give the same model, up to the
    rounding of sums that tasks add in any order.
    """
    slim = with_split(features_df.select(key, *[F.col(f"`{c}`") for c in columns], "label"), key)
    laid_out = slim.repartition(partitions, key).sortWithinPartitions(key)
    return laid_out.persist(StorageLevel.MEMORY_AND_DISK)


def fit(train: DataFrame, columns, estimator) -> PipelineModel:
    """Fits assembler and estimator on the training rows.

    The label's metadata names all classes, so a class that no training row
    has still gets a probability.
    """
    classes = {"ml_attr": {"type": "nominal", "num_vals": NUM_CLASSES}}
    train = train.withMetadata("label", classes)
    return Pipeline(stages=[assembler(columns), estimator]).fit(train)


def scored(model: PipelineModel, df: DataFrame, keep=("movieId",)) -> DataFrame:
    """keep columns, label, prediction and the class probabilities as an array."""
    out = model.transform(df)
    return out.select(*keep, "label", "prediction", vector_to_array("probability").alias("probability"))


def save_model(model: PipelineModel, path: str) -> str:
    """Saves a fitted pipeline to a new folder that later sessions can load."""
    model.save(path)
    return path


def classified(model: PipelineModel, df: DataFrame, keep=("movieId",)) -> DataFrame:
    """keep columns, prediction and the class probabilities of rows that have no label yet."""
    return model.transform(df).select(*keep, "prediction", vector_to_array("probability").alias("probability"))


def accuracy_table(predictions: DataFrame, features_label: str | None = None) -> DataFrame:
    """One row: correct, total and accuracy = 100*correct/total rounded half up to 2 decimals."""
    agg = predictions.agg(
        F.coalesce(F.sum((F.col("prediction") == F.col("label")).cast("bigint")), F.lit(0)).alias("correct"),
        F.count(F.lit(1)).alias("total"))
    out = agg.withColumn("accuracy", F.when(F.col("total") > 0, round_half_up("correct", "total")))
    if features_label is not None:
        out = out.select(F.lit(features_label).alias("features"), "correct", "total", "accuracy")
    return out


def confusion_matrix(predictions: DataFrame, n_classes: int = NUM_CLASSES) -> DataFrame:
    """Rows per (label, prediction) over every pair of the n_classes classes, zeros included.

    ``share_of_label`` is the cell's share of its label's rows (the recall
    on the diagonal), null for a label with no rows.  Predictions are
    counted in one aggregate with partial results map-side; the grid of
    class pairs comes from a generator, not a cross join, and holds
    n_classes squared rows.
    """
    counts = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("movies"))
    classes = F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda c: c.cast("double"))
    grid = (predictions.sparkSession.range(1)
            .select(F.explode(classes).alias("label"))
            .select("label", F.explode(classes).alias("prediction")))
    cells = grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("movies"), F.lit(0)).alias("movies"))
    label_rows = F.sum("movies").over(Window.partitionBy("label"))
    return cells.select("label", "prediction", "movies",
                        (F.col("movies") / F.when(label_rows > 0, label_rows)).alias("share_of_label"))


def majority_baseline(split_df: DataFrame) -> DataFrame:
    """Accuracy on the test rows of predicting the most common training label (ties to the smaller).

    One pass counts training and test rows per label; the pick and the
    test total come from windows over that result, one row per class.
    No training rows give no row.
    """
    per_label = split_df.groupBy("label").agg(
        F.sum(F.col("is_train").cast("bigint")).alias("n_train"),
        F.sum((~F.col("is_train")).cast("bigint")).alias("n_test"))
    ranked = per_label.select(
        "label", "n_train", "n_test",
        F.sum("n_test").over(Window.partitionBy()).alias("total"),
        F.row_number().over(Window.orderBy(F.col("n_train").desc(), F.col("label").asc())).alias("rank"))
    top = ranked.where((F.col("rank") == 1) & (F.col("n_train") > 0))
    return top.select(F.col("label").alias("baseline_label"), F.col("n_test").alias("correct"),
                      F.col("total"),
                      F.when(F.col("total") > 0, round_half_up("n_test", "total")).alias("accuracy"))
