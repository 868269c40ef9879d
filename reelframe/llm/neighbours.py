"""Nearest vectors by learned partitions.

1. On a bounded sample, link each vector to its nearest neighbours.
2. Cut this graph into parts of equal size that break few links: vectors move
   to the part that most of their neighbours are in, as far as it has room.
3. Train a small network to tell a vector's part from the vector.
4. Index every vector under its most probable part.  A query visits its most
   probable parts and is compared exactly with all vectors there.

Vectors and queries travel in blocks of one part, so a part of any size is
many blocks and never one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.sources.tables import load

NEIGHBOURS = 10
# The partitions are learned from at most this many vectors.
SAMPLE = 8_000
# Vectors without clear clusters need many visits: 25 of 32 parts hold 0.95 of the
# true neighbours of 64-dimensional noise.  Text embeddings need far fewer.
PARTS, VISITS = 32, 25
BLOCK = 4096


def neighbour_graph(x: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
    """The ``k`` nearest others of each row."""
    norm = (x * x).sum(1)
    out = np.zeros((len(x), min(k, len(x) - 1)), np.int64)
    for at in range(0, len(x), 512):
        near = norm - 2 * x[at:at + 512] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = np.inf
        out[at:at + 512] = np.argpartition(near, out.shape[1] - 1, 1)[:, :out.shape[1]]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, passes: int = 30, seed: int = 3) -> np.ndarray:
    """A part for each row; sizes differ by 5 % of their mean at most."""
    rng = np.random.default_rng(seed)
    room = int(np.ceil(len(x) / parts * 1.05))
    # Start from repeated halving along random pairs of far vectors.
    label = np.zeros(len(x), np.int64)
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        a = x[group[np.argmax(((x[group] - x[rng.choice(group)]) ** 2).sum(1))]]
        b = x[group[np.argmax(((x[group] - a) ** 2).sum(1))]]
        order = np.argsort(x[group] @ (b - a), kind="stable")
        groups += [group[order[:len(group) // 2]], group[order[len(group) // 2:]]]
    for i, group in enumerate(groups):
        label[group] = i
    both = np.concatenate((np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()))
    other = np.concatenate((graph.ravel(), np.repeat(np.arange(len(x)), graph.shape[1])))
    for _ in range(passes):
        votes = np.bincount(both * parts + label[other], minlength=len(x) * parts).reshape(-1, parts)
        size = np.bincount(label, minlength=parts)
        gain = votes - votes[np.arange(len(x)), label][:, None]
        best = gain.argmax(1)
        moves = np.flatnonzero(gain.max(1) > 0)
        moved = 0
        for i in moves[np.argsort(-gain[moves, best[moves]], kind="stable")]:
            if size[best[i]] < room and rng.random() < 0.7:
                size[label[i]] -= 1
                size[best[i]] += 1
                label[i] = best[i]
                moved += 1
        if moved < len(x) / 1000:
            break
    return label


@dataclass
class Router:
    """A network with one hidden layer that gives each part's probability."""

    mean: np.ndarray
    scale: float
    layers: list[np.ndarray]

    def hidden(self, x):
        x = np.concatenate(((x - self.mean) / self.scale, np.ones((len(x), 1))), 1)
        return x, np.concatenate((np.maximum(x @ self.layers[0], 0), np.ones((len(x), 1))), 1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.hidden(x)[1] @ self.layers[1]


def train_router(x: np.ndarray, target: np.ndarray, hidden: int = 128, passes: int = 30, seed: int = 5) -> Router:
    """Fit to ``target``, each row's share of neighbours in every part, by Adam on cross-entropy."""
    rng = np.random.default_rng(seed)
    shapes = ((x.shape[1] + 1, hidden), (hidden + 1, target.shape[1]))
    router = Router(x.mean(0), float(x.std()) or 1.0, [rng.normal(0, (2 / a) ** 0.5, (a, b)) for a, b in shapes])
    first, second, step = [0 * w for w in router.layers], [0 * w for w in router.layers], 0
    for _ in range(passes):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 128):
            batch = order[at:at + 128]
            inputs, active = router.hidden(x[batch])
            score = active @ router.layers[1]
            p = np.exp(score - score.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - target[batch]) / len(batch)
            back = (error @ router.layers[1].T)[:, :-1] * (active[:, :-1] > 0)
            step += 1
            for i, slope in enumerate((inputs.T @ back, active.T @ error)):
                slope = slope + 1e-5 * router.layers[i]
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.001 * (slope ** 2 - second[i])
                router.layers[i] -= 0.002 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return router


def learn_partitions(x: np.ndarray, parts: int = PARTS) -> Router:
    """Partition a sample of vectors and train the router on the parts of each one's neighbourhood."""
    parts = max(1, min(parts, len(x) // 8))
    graph = neighbour_graph(x)
    label = balanced_parts(x, graph, parts)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.repeat(np.arange(len(x)), graph.shape[1]), label[graph].ravel()), 1)
    np.add.at(target, (np.arange(len(x)), label), graph.shape[1] / 2)
    return train_router(x, target / target.sum(1, keepdims=True))


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) as doubles, without vectors that have no place in the space."""
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & real & F.exists("embedding", lambda x: x != 0)))


def _blocks(router, visits: int, size: int):
    """Rows grouped into blocks of one part each; a row goes to its ``visits`` most probable parts."""
    def block(part, held):
        return {"part": part, "ids": np.concatenate([h[0] for h in held]).tobytes(),
                "vectors": np.concatenate([h[1] for h in held]).tobytes()}

    def group(batches):
        waiting: dict[int, list] = {}
        for pdf in batches:
            for at in range(0, len(pdf), BLOCK):
                ids = pdf.vec_id.to_numpy(np.int64)[at:at + BLOCK]
                x = np.stack(pdf.embedding.iloc[at:at + BLOCK])
                parts = np.argsort(-router.value.scores(x), 1, kind="stable")[:, :visits]
                out = []
                for part in np.unique(parts):
                    rows = (parts == part).any(1)
                    held = waiting.setdefault(int(part), [])
                    held.append((ids[rows], x[rows]))
                    if sum(len(h[0]) for h in held) >= size:
                        out.append(block(int(part), waiting.pop(int(part))))
                if out:
                    yield pd.DataFrame(out)
        if waiting:
            yield pd.DataFrame([block(part, held) for part, held in waiting.items()])
    return group


def _compare(k: int):
    def compare(batches):
        for pdf in batches:
            for q_ids, q_raw, ids, raw in zip(pdf.q_ids, pdf.q_vectors, pdf.ids, pdf.vectors):
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                q, x = (np.frombuffer(r, np.float64).reshape(len(i), -1) for r, i in ((q_raw, q_ids), (raw, ids)))
                norm, rows = (x * x).sum(1), []
                for at in range(0, len(q), 256):
                    rough = norm - 2 * q[at:at + 256] @ x.T
                    for query, vector, row in zip(q_ids[at:at + 256], q[at:at + 256], rough):
                        row[ids == query] = np.inf
                        last = np.partition(row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
                        # The rough distances are off by rounding; what is near the limit is measured exactly.
                        near = np.flatnonzero((row <= last + 1e-9 * (norm.max() + vector @ vector)) & (row < np.inf))
                        exact = np.sqrt(((x[near] - vector) ** 2).sum(1))
                        best = np.lexsort((ids[near], exact))[:k]
                        rows += zip([query] * len(best), ids[near][best], exact[best])
                yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
    return compare


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, visits: int = VISITS) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest ``vectors`` found for each of ``queries``.

    Both have ``vec_id`` and ``embedding``.  ``score`` is the Euclidean
    distance; ties go to the smaller id.  A query never finds its own id.
    Rows without an id, and null, zero or non-finite vectors, take no part,
    nor do vectors of another length than most of the sample's.  Of queries
    that share an id, the smallest vector is searched.
    """
    usable = _usable(vectors)
    sample = usable.orderBy(F.xxhash64("vec_id"), "embedding").limit(SAMPLE).toPandas()
    found = "query_id long, vec_id long, score double"
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = int(sample.embedding.map(len).mode()[0])
    same = F.size("embedding") == width
    router = vectors.sparkSession.sparkContext.broadcast(
        learn_partitions(np.stack(sample.embedding[sample.embedding.map(len) == width])))
    schema = "part int, ids binary, vectors binary"
    index = usable.filter(same).mapInPandas(_blocks(router, 1, BLOCK), schema)
    asked = (_usable(queries).filter(same).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
             .mapInPandas(_blocks(router, visits, BLOCK // 4), schema)
             .select("part", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")))
    met = index.join(asked, "part").drop("part").mapInPandas(_compare(k), found)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of each one whose id is divisible by 100."""
    vectors = load(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
