"""Consistent hashing with bounded loads.

Each shard has ``VIRTUAL_NODES`` places on a ring of 64-bit hashes; the stretch
before a place is its arc.  A document goes to the shard whose arc its hash
falls into.  A shard's capacity is bounded, and documents that find it full
go on clockwise to the next shard with room.

Only the number of documents of each arc decides who goes on, so the walk runs
over shards x virtual nodes numbers.  Spark counts the arcs, numbers the
documents of each arc by their hash, and looks up which shard takes them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.storage import saved
from reelframe.llm.texthash import mix
from reelframe.sources.tables import load

SHARDS = 40
VIRTUAL_NODES = 128


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """(end of each arc, its shard), by position; a shard's places do not depend on the other shards."""
    shard = np.repeat(np.arange(shards), virtual_nodes)
    place = mix(shard.astype(np.uint64) * np.uint64(1_000_003) + np.tile(np.arange(1, virtual_nodes + 1, dtype=np.uint64), shards))
    place = mix(place).view(np.int64)
    order = np.lexsort((shard, place))
    return place[order], shard[order]


def capacities(total: int, shards: int, slack: float) -> np.ndarray:
    """Documents that each shard may hold; without slack, they add up to ``total``."""
    if slack:
        return np.full(shards, int(np.ceil(total * (1 + slack) / shards)))
    return total // shards + (np.arange(shards) < total % shards)


def walk(counts: np.ndarray, owner: np.ndarray, room: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each arc, the (shard, documents) that take its documents, in order.

    Every arc first fills its own shard; what overflows moves on one arc at a
    time, all arcs together, so no arc is favoured for coming first.
    """
    room, arcs = room.copy(), len(counts)
    taken: list[list[tuple[int, int]]] = [[] for _ in range(arcs)]
    waiting = {arc: int(n) for arc, n in enumerate(counts) if n}
    for step in range(arcs):
        for arc in list(waiting):
            shard = int(owner[(arc + step) % arcs])
            n = min(waiting[arc], int(room[shard]))
            if n:
                taken[arc].append((shard, n))
                room[shard] -= n
                waiting[arc] -= n
                if not waiting[arc]:
                    del waiting[arc]
        if not waiting:
            break
    return taken


def assign_shards(docs: DataFrame, shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 16.  ``slot`` numbers a shard's
    documents from 0 without gaps.  Without slack, shard counts differ by
    one at most; with it, they stay below ``1 + slack`` times the mean and
    fewer documents move when a shard is added.  Null ids and texts, and
    repeated rows, are placed like all others.
    """
    arc_ends, owner = ring(shards)
    arcs = len(owner)

    @F.pandas_udf("int")
    def arc_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(arc_ends, place.to_numpy()) % arcs).astype("int32")

    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = saved(rows.withColumn("place", F.xxhash64("doc_id", "text_crc32", "size")).withColumn("arc", arc_of("place")), "digests")
    counts = np.zeros(arcs, np.int64)
    for r in rows.groupBy("arc").count().collect():
        counts[r["arc"]] = r["count"]
    # One row for each arc and shard that takes some of it: [first number, first slot, shard].
    filled, steps = np.zeros(shards, np.int64), []
    for arc, taken in enumerate(walk(counts, owner, capacities(int(counts.sum()), shards, slack))):
        number = 0
        for shard, n in taken:
            steps.append((arc, number, filled[shard], shard))
            filled[shard] += n
            number += n
    table = np.array(steps, np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 44) + table[:, 1]

    @F.pandas_udf("shard int, slot long")
    def take(arc: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (arc.to_numpy(np.int64) << 44) + number.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"shard": table[at, 3].astype(np.int32), "slot": table[at, 2] + number - table[at, 1]})

    number = F.row_number().over(Window.partitionBy("arc").orderBy("place", "doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("number", number).withColumn("taken", take("arc", "number"))
            .select("doc_id", "size", "text_crc32", "taken.*"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose counts differ by one at most."""
    return assign_shards(load(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
