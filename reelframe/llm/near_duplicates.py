"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the multiset of its five-word shingles.  Two documents are
near-duplicates when the overlap of their multisets (sum of the smaller
counts over sum of the larger counts) is at least 0.8.

1. BagMinHash signatures.  A shingle that occurs w times covers the weight
   levels 1..w.  The levels are split into the ranges 1, 2, 3-4, 5-8, ...;
   each range is a Poisson process of points (time, level, register), drawn
   from the shingle's hash, and a register keeps the earliest point whose
   level is covered.  Two signatures agree in a register with a probability
   equal to the overlap.  Points come in order of time, and nearly all
   processes stop at their first, so cost follows the number of shingles
   and not their counts.
2. Signatures are cut into bands; texts that agree in a band are candidates.
   Each is compared with the smallest text of its band's bucket, and the
   links found are merged into groups.  Where a bucket still holds several
   groups, its texts outside the largest are compared with all others
   there, block against block, as products of incidence matrices.  So no
   link among candidates is lost, and no pair of a bucket becomes a row.
3. Each compared pair is verified on the real multisets.

Equal texts are one candidate.  A document without words (null, empty or
only punctuation) is in no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.components import connected_components
from reelframe.llm.storage import saved
from reelframe.llm.texthash import blocks, mix
from reelframe.sources.tables import load

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCK_CHARS = 1 << 18
BANDS, ROWS = 26, 5      # at an overlap of 0.8, a pair shares no band once in 30,000

# A character that belongs to a word.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_counts(texts) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, texts, text of each shingle, hash, count), for blocks of texts.

    A text of one to four words has one shingle, of all its words.
    """
    for block in blocks(texts):
        at, hashes = block.shingles(SHINGLE_WORDS)
        owner = block.text[at]
        words = np.bincount(block.text, minlength=block.count)
        for n in range(1, SHINGLE_WORDS):
            short, h = block.shingles(n)
            keep = words[block.text[short]] == n
            owner, hashes = np.append(owner, block.text[short][keep]), np.append(hashes, h[keep])
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        start = np.flatnonzero(new)
        yield block.first, block.count, owner[start], hashes[start], np.diff(np.append(start, len(owner)))


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1]."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def bag_signatures(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int,
                   registers: int) -> np.ndarray:
    """BagMinHash signatures: a row for each text, zeros for a text without shingles."""
    # One process for each shingle and range of levels that it reaches: (0,1], (1,2], (2,4], (4,8], ...
    ranges = np.ceil(np.log2(counts)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(owner)), ranges)
    level = np.arange(len(item)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.where(level == 0, 1, low)
    seed = mix(hashes[item] + level.astype(np.uint64) * _GOLDEN)
    total = np.bincount(owner, counts, texts)
    best = np.full(texts * registers, np.inf)
    value = np.zeros(texts * registers, np.uint64)
    horizon = (np.log(registers) + 4) / np.maximum(total, 1)
    live, time, state = np.arange(len(item)), np.zeros(len(item)), seed
    while True:
        waiting = []
        while len(live):
            drawn = mix(state + _GOLDEN)
            after = time - np.log(_unit(drawn)) / (registers * width[live])
            early = after <= horizon[owner[item[live]]]
            waiting.append((live[~early], time[~early], state[~early]))
            live, time, state = live[early], after[early], drawn[early]
            place = mix(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            covered = low[live] + _unit(mix(place + _GOLDEN)) * width[live] <= counts[item[live]]
            slot = owner[item[live]] * registers + (place % np.uint64(registers)).astype(np.int64)
            slot, t, mark = slot[covered], time[covered], place[covered]
            order = np.lexsort((t, slot))
            slot, t, mark = slot[order], t[order], mark[order]
            first = np.ones(len(slot), bool)
            first[1:] = slot[1:] != slot[:-1]
            slot, t, mark = slot[first], t[first], mark[first]
            better = t < best[slot]
            best[slot[better]], value[slot[better]] = t[better], mark[better]
        unfilled = np.isinf(best).reshape(texts, registers).any(1) & (total > 0)
        if not unfilled.any():
            return value.reshape(texts, registers)
        # Rare: texts with an empty register go on to a later horizon.
        horizon[unfilled] *= 2
        live, time, state = (np.concatenate(x) for x in zip(*waiting))
        again = unfilled[owner[item[live]]]
        live, time, state = live[again], time[again], state[again]


def _signed(batches):
    salt = np.arange(BANDS, dtype=np.uint64) * _GOLDEN
    for pdf in batches:
        keys: list = [None] * len(pdf)
        for first, n, owner, hashes, counts in shingle_counts(pdf.text):
            signature = bag_signatures(owner, hashes, counts, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            key = np.zeros((n, BANDS), np.uint64) + salt
            for r in range(ROWS):
                key = mix(key * np.uint64(31) + signature[:, :, r])
            filled = np.bincount(owner, minlength=n) > 0
            for i in range(n):
                keys[first + i] = key[i].astype(np.int64) if filled[i] else []
        yield pd.DataFrame({"doc_id": pdf.doc_id, "content": pdf.content, "bands": keys})


def _overlaps(batches):
    for pdf in batches:
        for at in range(0, len(pdf), 64):
            part = pdf.iloc[at:at + 64]
            n, share = len(part), np.zeros(len(part))
            bags = [{}, {}]
            for bag, texts in zip(bags, (part.text_u, part.text_v)):
                for first, count, owner, hashes, counts in shingle_counts(texts):
                    cut = np.searchsorted(owner, np.arange(count + 1))
                    for i in range(count):
                        bag[first + i] = hashes[cut[i]:cut[i + 1]], counts[cut[i]:cut[i + 1]]
            for i in range(n):
                (a, p), (b, q) = bags[0][i], bags[1][i]
                _, x, y = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                both = np.minimum(p[x], q[y]).sum()
                share[i] = both / max(1, p.sum() + q.sum() - both)
            yield pd.DataFrame({"u": part.u, "v": part.v, "overlap": share})


def _elements(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, element, size of each text): a shingle's k-th occurrence is an element of its own."""
    owners, elements, size = [], [], np.zeros(len(texts))
    for first, n, owner, hashes, counts in shingle_counts(texts):
        k = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        owners.append(first + np.repeat(owner, counts))
        elements.append(mix(np.repeat(hashes, counts) + k.astype(np.uint64) * _GOLDEN))
        size[first:first + n] = np.bincount(owner, counts, n)
    return np.concatenate(owners), np.concatenate(elements), size


def _block_links(batches):
    """Pairs of groups that a pair of texts, one from either block, links."""
    for pdf in batches:
        links = set()
        for left, right in zip(pdf.left, pdf.right):
            (at, a, size_a), (bt, b, size_b) = (_elements([x["text"] for x in side]) for side in (left, right))
            common = np.intersect1d(a, b)
            shared = np.zeros((len(left), len(right)), np.float32)
            for i in range(0, len(common), 4096):
                part = common[i:i + 4096]
                hot = []
                for owner, element, n in ((at, a, len(left)), (bt, b, len(right))):
                    place = np.minimum(np.searchsorted(part, element), len(part) - 1)
                    found = part[place] == element
                    matrix = np.zeros((n, len(part)), np.float32)
                    matrix[owner[found], place[found]] = 1
                    hot.append(matrix)
                shared += hot[0] @ hot[1].T
            near = shared >= SIMILARITY * (size_a[:, None] + size_b[None, :] - shared)
            for i, j in zip(*np.nonzero(near)):
                if left[i]["label"] != right[j]["label"]:
                    links.add((left[i]["label"], right[j]["label"]))
        yield pd.DataFrame(sorted(links), columns=["u", "v"], dtype="int64")


def _links_inside(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between groups that still share a bucket.

    The texts outside a bucket's largest group meet all of its texts, in
    blocks of about ``BLOCK_CHARS``, so no pair becomes a row.
    """
    labelled = (members.filter("size > 2").join(groups, "node", "left")
                .select("key", "node", F.coalesce("component", "node").alias("label")))
    main = (labelled.groupBy("key", "label").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
            .filter("labels > 1").drop("labels"))
    mixed = labelled.join(main, "key").join(texts, "node")
    cuts = mixed.groupBy("key").agg(F.ceil(F.sum(F.length("text") + 1) / BLOCK_CHARS).alias("cuts"))
    blocks_of = saved(mixed.join(cuts, "key")
                      .groupBy("key", (F.col("label") != F.col("main")).alias("apart"),
                               F.expr("pmod(xxhash64(node), cuts)").alias("block"))
                      .agg(F.collect_list(F.struct("label", "text")).alias("texts")), "blocks")
    apart = blocks_of.filter("apart").select("key", F.col("texts").alias("left"))
    return apart.join(blocks_of.select("key", F.col("texts").alias("right")), "key").select("left", "right") \
        .mapInPandas(_block_links, "u long, v long").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, content, group_id, leader) for each row of ``docs`` (doc_id, text).

    ``content`` is the text's MD5 digest.  ``group_id`` is the smallest
    doc_id of the row's group, a group being the documents joined by chains
    of near-duplicates; a document without any has its own id.  ``leader``
    is true for rows with the text that represents the group: repeated rows
    and equal texts are all leaders or none.  Rows without words are never
    grouped, and lead.  Null ids are allowed and sort last.
    """
    docs = docs.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("content"))
    # Ids travel as text, since a batch with a null would turn longs into floats.
    signed = (docs.withColumn("doc_id", F.col("doc_id").cast("string"))
              .mapInPandas(_signed, "doc_id string, content string, bands array<long>"))
    signed = saved(signed.withColumn("doc_id", F.col("doc_id").cast("long")), "signed")
    nodes = saved(signed.filter(F.size("bands") > 0).groupBy("content")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
                  .withColumn("node", F.monotonically_increasing_id()), "nodes")
    buckets = nodes.select("node", F.explode("bands").alias("key"))
    heads = buckets.groupBy("key").agg(F.min("node").alias("head"), F.count("*").alias("size")).filter("size > 1")
    members = saved(buckets.join(heads, "key"), "members")
    asked = nodes.join(members.select("node").distinct(), "node").select("node", "content", "doc_id")
    texts = saved(docs.join(asked, (docs.content == asked.content) & docs.doc_id.eqNullSafe(asked.doc_id))
                  .select("node", "text").dropDuplicates(["node"]), "texts")
    links = saved(members.filter("node != head").select(F.col("node").alias("u"), F.col("head").alias("v")).distinct()
                  .join(texts.select(F.col("node").alias("u"), F.col("text").alias("text_u")), "u")
                  .join(texts.select(F.col("node").alias("v"), F.col("text").alias("text_v")), "v")
                  .mapInPandas(_overlaps, "u long, v long, overlap double")
                  .filter(F.col("overlap") >= SIMILARITY).select("u", "v"), "links")
    groups = connected_components(links)
    more = saved(_links_inside(members, groups, texts), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    labelled = nodes.join(groups, "node", "left").select(
        "content", "doc_id", F.coalesce("component", "node").alias("component"))
    lead = labelled.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content")).alias("lead"))
    by_text = labelled.join(lead, "component").select(
        "content", F.col("lead.doc_id").alias("group_id"), (F.col("lead.content") == F.col("content")).alias("leader"))
    return (signed.select("doc_id", "content").join(by_text, "content", "left")
            .select("doc_id", "content", F.coalesce("group_id", "doc_id").alias("group_id"),
                    F.coalesce("leader", F.lit(True)).alias("leader")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the id of its near-duplicate group."""
    return near_duplicate_groups(load(spark, folder, "documents")).select("doc_id", "group_id", "leader")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with all its columns; rows without words all stay."""
    worded = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    followers = near_duplicate_groups(docs).filter("not leader").select("content").distinct()
    kept = (docs.filter(worded)
            .select(F.md5(F.col("text").cast("binary")).alias("content"), F.struct("*").alias("row"))
            .groupBy("content").agg(F.min_by("row", F.struct(F.col("row.doc_id").isNull(), "row.doc_id")).alias("row"))
            .join(followers, "content", "left_anti").select("row.*"))
    return kept.unionByName(docs.filter(~worded))
