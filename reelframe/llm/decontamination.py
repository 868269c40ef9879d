"""Finding benchmark passages in documents by a prefix-filtered containment join.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  Each benchmark item is cut into windows of ten words; a shorter item is
one window.  A window is contained in a document only if all its shingles (runs
of three words) are, so a join on one of them finds every place:

1. Count, over all documents, the shingles that occur in the benchmark.
2. Order each window's shingles by these counts; the rarest is its prefix.
3. Documents offer the places of prefix shingles only, each with the words
   around it.  A bitmap of fixed size keeps other shingles out of the shuffle.
4. Join on the shingle, check that the window fits at that position and in that
   length, and compare its words one by one.

Nothing depends on the size of the benchmark except the number of joined rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.storage import saved
from reelframe.llm.texthash import blocks
from reelframe.sources.tables import load

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BITMAP_BITS = 24


def _words(block, first: int, last: int) -> list[str]:
    return [block.data[s:e].tobytes().decode("utf-8", "replace")
            for s, e in zip(block.start[first:last], block.end[first:last])]


def _windows(batches):
    for pdf in batches:
        rows, items = [], pdf.item_id.tolist()
        for block in blocks(pdf.text):
            shingles = {n: dict(zip(*(x.tolist() for x in _signed(*block.shingles(n))))) for n in range(1, SHINGLE_WORDS + 1)}
            counts = np.bincount(block.text, minlength=block.count)
            for i, (start, n) in enumerate(zip((np.cumsum(counts) - counts).tolist(), counts.tolist())):
                size, length = min(n, SHINGLE_WORDS), min(n, WINDOW_WORDS)
                for at in range(start, start + n - length + 1) if n else ():
                    inside = [shingles[size][j] for j in range(at, at + length - size + 1)]
                    rows.append((items[block.first + i], _words(block, at, at + length), size, inside))
        yield pd.DataFrame(rows, columns=["item_id", "words", "shingle_words", "shingles"])


def _signed(at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return at, hashes.astype(np.int64)


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """A bit for each value that the low bits of ``shingle`` take."""
    used = shingles.select(F.col("shingle").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)).cast("int").alias("slot")).distinct()
    bits = np.zeros(1 << BITMAP_BITS, bool)
    bits[used.toPandas().slot.to_numpy(np.int64)] = True
    return np.packbits(bits)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64((1 << BITMAP_BITS) - 1)
    return (bitmap[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7)).astype(np.uint8))) & 1 == 1


def _counting(bitmap, sizes):
    def count(batches):
        for pdf in batches:
            found = [np.zeros(0, np.int64)]
            for block in blocks(pdf.text):
                for n in sizes:
                    _, hashes = block.shingles(n)
                    found.append(hashes[_marked(bitmap.value, hashes)].astype(np.int64))
            shingle, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"shingle": shingle, "n": n})
    return count


def _offering(bitmap, sizes):
    def offer(batches):
        for pdf in batches:
            n_words, places = np.zeros(len(pdf), np.int64), [[] for _ in range(len(pdf))]
            for block in blocks(pdf.text):
                counts = np.bincount(block.text, minlength=block.count)
                ends = np.cumsum(counts)
                n_words[block.first:block.first + block.count] = counts
                for n in sizes:
                    at, hashes = block.shingles(n)
                    marked = _marked(bitmap.value, hashes)
                    for i, h in zip(at[marked].tolist(), hashes[marked].astype(np.int64).tolist()):
                        text = block.text[i]
                        start, end = ends[text] - counts[text], ends[text]
                        first = max(start, i - WINDOW_WORDS + n)
                        places[block.first + text].append(
                            {"shingle": h, "first": int(first - start), "before": int(i - first),
                             "words": _words(block, first, min(end, i + WINDOW_WORDS))})
            yield pd.DataFrame({"doc_id": pdf.doc_id, "content": pdf.content, "n_words": n_words, "places": places})
    return offer


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): what it holds of ``benchmark`` (item_id, text).

    Returns doc_id, ``content`` (the text's MD5 digest), ``n_words``,
    ``spans`` (the word ranges [start, end) of contained windows, sorted) and
    ``items`` (the distinct ids of their items as sorted strings).  Null
    texts have no words; windows of items with a null id count in the spans
    only.  Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("content"))
    # Ids travel as text, since a batch with a null would turn longs into floats.
    windows = saved(benchmark.select(F.col("item_id").cast("string"), "text").mapInPandas(
        _windows, "item_id string, words array<string>, shingle_words int, shingles array<long>"), "windows")
    sizes = [r[0] for r in windows.select("shingle_words").distinct().collect()]
    inside = windows.select("item_id", "words", F.posexplode("shingles").alias("offset", "shingle"))
    asked = spark.sparkContext.broadcast(_bitmap(inside))
    counts = (docs.select("text").mapInPandas(_counting(asked, sizes), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    prefixes = saved(inside.join(counts, "shingle").groupBy("item_id", "words")
                     .agg(F.min(F.struct("n", "shingle", "offset")).alias("rarest"))
                     .select("item_id", "words", "rarest.shingle", "rarest.offset"), "prefixes")
    joined = spark.sparkContext.broadcast(_bitmap(prefixes))
    offered = docs.select(F.col("doc_id").cast("string"), "content", "text").mapInPandas(
        _offering(joined, sizes), "doc_id string, content string, n_words long, "
        "places array<struct<shingle: long, first: long, before: int, words: array<string>>>")
    offered = saved(offered.withColumn("doc_id", F.col("doc_id").cast("long")), "places")
    places = (offered.filter(F.size("places") > 0).dropDuplicates(["content"])
              .select("content", F.explode("places").alias("place"))
              .select("content", "place.shingle", "place.first", "place.before", F.col("place.words").alias("around")))
    length = F.size("words")
    skip = F.col("before") - F.col("offset")
    hits = (places.join(prefixes, "shingle")
            .filter((skip >= 0) & (skip + length <= F.size("around")))
            .filter(F.slice("around", F.greatest(skip, F.lit(0)) + 1, length) == F.col("words"))
            .select("content", "item_id", (F.col("first") + skip).alias("start"), length.alias("length"))
            .groupBy("content").agg(
                F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
                F.array_sort(F.collect_set("item_id")).alias("items")))
    none = F.array()
    return (offered.select("doc_id", "content", "n_words").join(hits, "content", "left")
            .withColumn("spans", F.coalesce("spans", none.cast("array<struct<start: long, end: long>>")))
            .withColumn("items", F.coalesce("items", none.cast("array<string>"))))


def _covered(spans: str) -> F.Column:
    """Words in a sorted array of ranges that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a.n + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).cast("long").alias("n"),
        F.greatest(s["end"], a["end"]).alias("end")))["n"]


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, words inside benchmark windows, and the items found."""
    hits = benchmark_hits(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", _covered("spans").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark window; all columns stay."""
    bad = benchmark_hits(docs, benchmark).filter(F.size("spans") > 0).select("content").distinct()
    return (docs.select(F.struct("*").alias("row"), F.md5(F.col("text").cast("binary")).alias("content"))
            .join(bad, "content", "left_anti").select("row.*"))
