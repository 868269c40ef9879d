"""Grading of documents by ordinal regression on hashed text.

Rated documents fall into ordered grades: 0 toxic, 1 poor, 2 good.  A
cumulative-link (proportional odds) model gives every hashed feature one
weight, shared by all grades, and separates the grades by ordered
thresholds: P(grade >= k) = sigmoid(score - threshold[k]).  The model yields
an expected grade and, for selection, the tail probability P(grade >= 2).

Features of a text, each present or absent:
- its words, and their first four and five bytes, which catch new endings of
  known stems;
- word shapes ("A!" for shouted words, "a%" for words with symbols after
  them) that make up a tenth of the text or more;
- whether a fifth of the words repeat the word before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.texthash import WORDS, blocks, mix
from reelframe.sources.tables import load

GRADES = 3
BITS = 20
# The model is fitted on at most this many rated documents, chosen by a hash of their id.
MAX_RATED = 8_000
# Features of fewer rated documents have no weight: they would only retell those documents.
MIN_TEXTS = 4
# Texts whose features are held at once.
SLICE = 250
KEEP_PROBABILITY = 0.5


def _shape_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[:0x21] = 0
    table[0x30:0x3A], table[0x41:0x5B], table[0x61:0x7B], table[0x80:] = 0x30, 0x41, 0x61, 0x61
    return table


SHAPES = _shape_table()


def _common(text: np.ndarray, value: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, value) that are at least ``share`` of their text's entries."""
    if not len(text):
        return text, value
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(text)))
    keep = count >= share * np.bincount(text)[text[start]]
    return text[start][keep], value[start][keep]


def features(texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, ordered by text; features are below 2 ** BITS."""
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def add(block, text, value, kind):
        owners.append(block.first + text)
        found.append((mix(value + np.uint64(kind)) >> np.uint64(64 - BITS)).astype(np.int64))

    for block in blocks(texts):
        for kind, value in ((1, block.hash), (2, block.prefix_hash(4)), (3, block.prefix_hash(5))):
            add(block, *_common(block.text, value, 0), kind)
        again = np.zeros(len(block.hash), np.uint64)
        again[1:] = (block.hash[1:] == block.hash[:-1]) & (block.text[1:] == block.text[:-1])
        text, value = _common(block.text, again, 0.2)
        add(block, text[value == 1], value[value == 1], 4)
    for block in blocks(texts, SHAPES):
        # Runs of one class count as one: keep each word's first byte and every change after it.
        change = np.zeros(len(block.data), bool)
        change[1:] = block.data[1:] != block.data[:-1]
        before = np.concatenate(([0], np.cumsum(change)))
        code = mix(block.data.astype(np.uint64) + (before[1:] - before[np.maximum.accumulate(
            np.where(np.concatenate(([True], block.data[:-1] == 0)), np.arange(len(block.data)), 0))]).astype(np.uint64)
            * np.uint64(977))
        code[~change & (np.arange(len(code)) > 0)] = 0
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(code)))
        add(block, *_common(block.text, sums[block.end] - sums[block.start], 0.1), 5)
    owner, feature = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((feature, owner))
    owner, feature = owner[order], feature[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (feature[1:] != feature[:-1])
    return owner[new], feature[new]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    weights: np.ndarray       # one for each feature
    thresholds: np.ndarray    # ascending; P(grade >= k) = sigmoid(score - thresholds[k - 1])

    def tails(self, texts) -> np.ndarray:
        """P(grade >= k) for each text and k = 1, 2, ..."""
        texts, score = list(texts), []
        for at in range(0, len(texts), SLICE):
            part = texts[at:at + SLICE]
            owner, feature = features(part)
            score.append(np.bincount(owner, self.weights[feature], len(part)))
        return _sigmoid(np.concatenate([np.zeros(0), *score])[:, None] - self.thresholds)


def _part(texts: list, start: int) -> tuple[np.ndarray, np.ndarray]:
    owner, feature = features(texts[start:start + SLICE])
    return (owner + start).astype(np.int32), feature.astype(np.int32)


def fit(texts, grades: np.ndarray, passes: int = 30, rate: float = 0.1, penalty: float = 2e-5,
        seed: int = 7) -> OrdinalModel:
    """Fit by AdaGrad over mini-batches, with an L1 penalty that leaves chance features at zero."""
    texts, grades = list(texts), np.asarray(grades)
    count = len(texts)
    owner, feature = (np.concatenate(x) for x in zip(*(_part(texts, i) for i in range(0, len(texts), SLICE))))
    shared = (np.bincount(feature, minlength=1 << BITS) >= MIN_TEXTS)[feature]
    owner, feature = owner[shared], feature[shared]
    del texts, shared
    cut = np.searchsorted(owner, np.arange(count + 1))
    weights, seen = np.zeros(1 << BITS), np.full(1 << BITS, 1e-6)
    thresholds, seen_t = np.arange(GRADES - 1) - (GRADES - 1.0), np.full(GRADES - 1, 1e-6)
    rng = np.random.default_rng(seed)
    size = max(16, min(256, count // 20))
    for _ in range(passes):
        order = rng.permutation(count)
        for at in range(0, len(order), size):
            batch = order[at:at + size]
            lengths = cut[batch + 1] - cut[batch]
            place = np.repeat(cut[batch] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            row, column = np.repeat(np.arange(len(batch)), lengths), feature[place]
            score = np.bincount(row, weights[column], len(batch))
            # P(grade = g) is the difference of neighbouring tails; slope is d log P / d score.
            tails = _sigmoid(score[:, None] - thresholds)
            bounds = np.concatenate((np.ones((len(batch), 1)), tails, np.zeros((len(batch), 1))), 1)
            g, i = grades[batch], np.arange(len(batch))
            upper, lower = bounds[i, g], bounds[i, g + 1]
            slope = 1 - upper - lower
            width = np.maximum(upper - lower, 1e-9)
            used, inverse = np.unique(column, return_inverse=True)
            step = np.bincount(inverse, slope[row]) / len(batch)
            seen[used] += step ** 2
            pace = rate / np.sqrt(seen[used])
            moved = weights[used] + pace * step
            weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - pace * penalty * 10, 0)
            step = np.zeros(GRADES - 1)
            for k in range(GRADES - 1):
                density = tails[:, k] * (1 - tails[:, k])
                step[k] = (np.where(g == k, density, 0) - np.where(g == k + 1, density, 0)) @ (1 / width) / len(batch)
            seen_t += step ** 2
            thresholds = np.maximum.accumulate(thresholds + rate * step / np.sqrt(seen_t) + [0, 1e-6])
    return OrdinalModel(weights, thresholds)


def rated_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_RATED) -> pd.DataFrame:
    """(text, grade) of at most ``limit`` rated documents; rows that lack an id, text or rating are left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    chosen = (labels.filter("doc_id is not null and quality is not null and toxic is not null")
              .select("doc_id", grade.alias("grade"), F.xxhash64("doc_id").alias("place"))
              .orderBy("place", "grade").limit(limit).drop("place"))
    rated = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return rated.orderBy(F.xxhash64("doc_id"), "text", "grade").limit(limit).select("text", "grade").toPandas()


def graded(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``expected_grade`` (0 to 2), ``good_probability`` and ``keep``.

    A text without words gets the grade of an empty feature set.  Without any
    rated document nothing can be judged: the grades are null and all is kept.
    Columns that already have one of these names are replaced.
    """
    sample = rated_sample(docs, labels)
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("expected_grade", "good_probability", "keep")]
    if sample.empty:
        return docs.select(*columns, F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("double").alias("good_probability"), F.lit(True).alias("keep"))
    model = docs.sparkSession.sparkContext.broadcast(fit(sample.pop("text"), sample.grade.to_numpy()))

    @F.pandas_udf("expected_grade double, good_probability double")
    def grade(text: pd.Series) -> pd.DataFrame:
        tails = model.value.tails(text)
        return pd.DataFrame({"expected_grade": tails.sum(1), "good_probability": tails[:, -1]})

    return (docs.select(F.struct(*columns).alias("row"), grade("text").alias("grade"))
            .select("row.*", "grade.*").withColumn("keep", F.col("good_probability") >= KEEP_PROBABILITY))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected grade, probability of being good, and whether it is kept."""
    return (graded(load(spark, folder, "documents"), load(spark, folder, "labels"))
            .select("doc_id", "expected_grade", "good_probability", "keep"))
